"""Label rows with the data-quality rules they violate, split them and count violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.rules import (
    Rule,
    any_violation,
    failures_array,
    failures_string,
    status,
)


def check(df: DataFrame, rules: Sequence[Rule], failures_col: str = "dq_failures",
          status_col: str = "dq_status") -> DataFrame:
    """Keep every input column and add the violated codes (array, rule order) and the status."""
    return df.withColumns({failures_col: failures_array(rules), status_col: status(rules)})


def passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that violate no rule, without label columns.  Null-safe: every row goes to exactly
    one of :func:`passing` and :func:`failing`."""
    return df.where(~any_violation(rules))


def failing(df: DataFrame, rules: Sequence[Rule], failures_col: str = "dq_failures",
            status_col: str = "dq_status", sep: str = ",") -> DataFrame:
    """Rows that violate a rule, with the codes joined by ``sep`` and status ``'FAIL'``."""
    return df.where(any_violation(rules)).withColumns(
        {failures_col: failures_string(rules, sep), status_col: F.lit("FAIL")}
    )


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """``reason, rule_order`` for a rule set (a tiny constant table)."""
    return spark.createDataFrame(
        [(r.code, i) for i, r in enumerate(rules, start=1)], "reason string, rule_order int"
    )


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``reason, rule_order, violations`` with one row per rule, zeros included.

    One pass: every rule becomes a ``count_if`` of one global aggregate (partial aggregation on
    each task, a single-row final merge), then the row is unpivoted to one row per rule.
    """
    aggs = [F.count_if(F.coalesce(r.violation(), F.lit(False))).alias(f"v{i}")
            for i, r in enumerate(rules, start=1)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{r.code}', {i}, v{i}" for i, r in enumerate(rules, start=1))
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (reason, rule_order, violations)")


def violation_counts_by(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """``keys..., reason, violations`` for every key group and rule with at least one violation.

    Rows are aggregated per key into one count per rule first (with map-side partial
    aggregation, so a hot key costs no more than any other), and only the aggregated rows are
    unpivoted to one row per rule.
    """
    aggs = [F.count_if(F.coalesce(r.violation(), F.lit(False))).alias(f"v{i}")
            for i, r in enumerate(rules, start=1)]
    wide = df.groupBy(*keys).agg(*aggs)
    stack = ", ".join(f"'{r.code}', v{i}" for i, r in enumerate(rules, start=1))
    long = wide.selectExpr(*[f"`{k}`" for k in keys],
                           f"stack({len(rules)}, {stack}) as (reason, violations)")
    return long.where(F.col("violations") > 0)
