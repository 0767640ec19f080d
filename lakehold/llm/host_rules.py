"""Quality rules for documents and for the hosts they come from.

Each document is measured and checked on its own.  Failures of each rule are then summed by host,
and a host's failure rate is drawn towards what is usual among all hosts: the rates' mean and
spread give a beta prior, to which the host's own counts are added.  A few bad pages therefore
don't condemn a small host, while a host that mostly fails loses its other documents too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.storage import saved
from lakehold.llm.words import (
    SPACE,
    batches,
    in_repeated_runs,
    joined_bytes,
    span_hashes,
    word_spans,
)
from lakehold.session import ship_package

#: Rules beyond the base ones, on the columns of ``measured``.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines",
    "capitals": "n_capitals > 0.5 * word_chars",
}
BASE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
             "n_capitals")


def _measures(texts: list[str]) -> pd.DataFrame:
    data, begins = joined_bytes(texts)
    starts, ends = word_spans(data)
    bounds = np.searchsorted(starts, begins)

    def count(chosen: np.ndarray) -> np.ndarray:
        return np.add.reduceat(chosen, begins[:-1], dtype=np.int64)

    again = in_repeated_runs(span_hashes(data, starts, ends), bounds, 3)
    lines = [[x for x in t.split("\n") if x.strip(" \t\r\v\f")] for t in texts]
    return pd.DataFrame({
        "n_words": np.diff(bounds),
        "word_chars": count(~SPACE[data] & (data & 0xC0 != 0x80)),
        "n_symbols": count(_SYMBOLS[data]),
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": np.diff(np.append(0, np.cumsum(again))[bounds]),
        "n_lines": [len(x) for x in lines],
        "n_capitals": count((data >= 65) & (data <= 90)),
    })


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and counts over each whole text; a null text counts as empty."""

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].fillna("").tolist()
            for piece in batches(texts):
                own = part[["doc_id", "source"]].iloc[piece].reset_index(drop=True)
                yield pd.concat([own, _measures(texts[piece])], axis=1)

    return docs.select("doc_id", "source", "text").mapInPandas(
        measure, "doc_id long, source string, " + ", ".join(f"{m} long" for m in _MEASURES))


def host_rates(checked: DataFrame, rules: list[str]) -> DataFrame:
    """Each host's documents and its drawn-in failure rate for every rule (a boolean column).

    Documents without a host are left out, as they say nothing about one."""
    hosts = saved(checked.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules]), "hosts")
    spread = hosts.agg(*[f(F.col(r) / F.col("n")).alias(f"{k}_{r}") for r in rules
                         for k, f in (("mean", F.avg), ("var", F.var_pop))]).first()
    rates = []
    for r in rules:
        mean, var = spread[f"mean_{r}"] or 0.0, spread[f"var_{r}"] or 0.0
        weight = mean * (1 - mean) / var - 1 if var > 0 else 1e6
        weight = min(max(weight, 2.0), 1e6)
        rates.append(((F.col(r) + mean * weight) / (F.col("n") + weight)).alias(r))
    return hosts.select("source", "n", *rates)


def judged(docs: DataFrame, host_limit: float = 0.5) -> DataFrame:
    """Every document's counts, ``base_failed``, ``rules_failed`` (names) and ``kept``.

    A document is kept unless it fails a rule itself or its host's drawn-in failure rate for some
    rule is above ``host_limit``.  A null or empty text fails for its length; a document without
    a source is judged by its own text alone.  ``docs`` needs ``doc_id``, ``text`` and ``source``;
    other columns are ignored."""
    ship_package(docs.sparkSession)
    own = {"base": BASE, **RULES}
    stats = saved(measured(docs), "measures")
    checked = stats.select("*", *[F.expr(rule).alias(name) for name, rule in own.items()])
    rates = host_rates(checked, list(own))
    bad = saved(rates.where(F.greatest(*[F.col(r) for r in own]) > host_limit)
                .select("source", F.lit(True).alias("host_failed")), "bad-hosts")
    failed = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in own]))
    return checked.withColumn("rules_failed", failed).join(bad, "source", "left").select(
        "doc_id", *_MEASURES, F.col("base").alias("base_failed"), "rules_failed",
        F.coalesce("host_failed", F.lit(False)).alias("host_failed"),
        ((F.size("rules_failed") == 0) & F.col("host_failed").isNull()).alias("kept"))
