"""Data-quality rules as named violation predicates.

A :class:`Rule` pairs a reason code with a boolean column that is true when a row *violates* it.
Comparisons follow SQL three-valued logic: a comparison with a null is no violation, so a rule
set that must reject nulls needs an explicit :func:`not_null` rule.

Rules are built lazily (a callable returning the column) so rule sets can be declared at import
time, before any Spark session exists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakehold.functions.periods import whole_second_span


@dataclass(frozen=True)
class Rule:
    """A reason code and the predicate that flags a violating row."""

    code: str
    build: Callable[[], Column]

    def violation(self) -> Column:
        return self.build()


def positive(code: str, column: str) -> Rule:
    """Violated by values of zero or less; nulls and NaN pass."""
    return Rule(code, lambda: F.col(column) <= F.lit(0))


def not_negative(code: str, column: str) -> Rule:
    """Violated by values below zero; nulls and NaN pass."""
    return Rule(code, lambda: F.col(column) < F.lit(0))


def not_null(code: str, column: str) -> Rule:
    """Violated by a missing value."""
    return Rule(code, lambda: F.col(column).isNull())


def ordered(code: str, start: str, end: str) -> Rule:
    """Violated when ``end`` is at or before ``start``; a null on either side passes."""
    return Rule(code, lambda: F.col(end) <= F.col(start))


def max_duration(code: str, start: str, end: str, seconds: int) -> Rule:
    """Violated when ``end - start``, each truncated to whole seconds, exceeds ``seconds``."""
    return Rule(code, lambda: whole_second_span(start, end) > F.lit(seconds))


def any_violation(rules: Sequence[Rule]) -> Column:
    """True when at least one rule is violated, never null (unknown counts as passing)."""
    flags = [F.coalesce(r.violation(), F.lit(False)) for r in rules]
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out


def status(rules: Sequence[Rule]) -> Column:
    """``'FAIL'`` when any rule is violated, else ``'PASS'``."""
    return F.when(any_violation(rules), F.lit("FAIL")).otherwise(F.lit("PASS"))


def failures_array(rules: Sequence[Rule]) -> Column:
    """The violated reason codes in rule order, ``[]`` (never null) when there are none.

    Built by concatenating one- or zero-element arrays, so no lambda function is needed and the
    projection keeps its generated code.
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(r.violation(), F.array(F.lit(r.code))).otherwise(empty) for r in rules]
    return F.concat(*parts)


def failures_string(rules: Sequence[Rule], sep: str = ",") -> Column:
    """The violated reason codes in rule order joined by ``sep``; ``''`` when there are none."""
    return F.concat_ws(sep, *[F.when(r.violation(), F.lit(r.code)) for r in rules])
