"""Approximate and sampled aggregates: bounded memory per group, one pass, no raw rows moved.

* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary per group, merged
  across tasks): with accuracy ``a`` the rank error is at most ``n / a``.
* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a chosen relative
  standard deviation.
* Frequent keys are found from exact per-key counts, which Spark aggregates partially in every
  task; a hot key therefore never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile summaries: 1 / 10,000 of a group's size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of distinct-count sketches.
DISTINCT_RSD = 0.01


def quantiles_by(df: DataFrame, keys: Sequence[str], value: str | Column,
                 probabilities: Sequence[float], names: Sequence[str],
                 count_alias: str = "n", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key group: the number of non-null values and one approximate quantile per
    probability, each an actual value of the group."""
    v = F.col(value) if isinstance(value, str) else value
    q = F.percentile_approx(v, list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(F.count(v).alias(count_alias), q.alias("__q"))
    out = out.where(F.col(count_alias) > 0)
    return out.select(*keys, count_alias,
                      *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def distinct_count_by(df: DataFrame, keys: Sequence[str], items: Sequence[str],
                      rows_alias: str, distinct_alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per key group: exact rows and the approximate number of distinct ``items`` tuples (a
    null inside a tuple is a value)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows_alias),
        F.approx_count_distinct(F.struct(*items), rsd).alias(distinct_alias))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows: ``key, trips, share``.

    The total is computed first (one global count, aggregated partially per task) and used as a
    literal threshold, so no row of the data is joined or moved to a single task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("trips"))
    total = per_key.agg(F.sum("trips")).first()[0] or 0
    if total == 0:
        return per_key.limit(0).withColumn("share", F.lit(None).cast("double"))
    return (per_key.where(F.col("trips") >= F.lit(min_share * total))
            .withColumn("share", F.col("trips") / F.lit(float(total))))


def sampled_mean_by(df: DataFrame, keys: Sequence[str], value: str, fraction: float,
                    seed: int, certain_above: float | None = None) -> DataFrame:
    """Estimate the mean of ``value`` per key group from a random sample of the rows.

    Every row is kept with probability ``fraction`` (a filter on a seeded random number, so the
    sample is taken inside each task before any shuffle), except rows whose value exceeds
    ``certain_above``, which are always kept: a mean is dominated by its rare extreme values,
    and a plain sample either misses them or over-weights them.  Each kept row is weighted by
    the inverse of its inclusion probability; the estimate is the weighted mean (two decimals)
    and ``standard_error`` its linearised standard error.  ``sample_rows`` counts the rows used.
    """
    v = F.col(value)
    certain = F.lit(False) if certain_above is None else (v > F.lit(certain_above))
    kept = df.where(certain | (F.rand(seed) < F.lit(fraction)))
    sampled = ~certain
    w = F.when(certain, F.lit(1.0)).otherwise(F.lit(1.0 / fraction))
    has = v.isNotNull()
    sums = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.sum(F.when(has, w)).alias("w"),
        F.sum(F.when(has, w * v)).alias("wx"),
        F.sum(F.when(has & sampled, F.lit(1.0))).alias("n_s"),
        F.sum(F.when(has & sampled, v)).alias("x_s"),
        F.sum(F.when(has & sampled, v * v)).alias("xx_s"))
    mean = F.col("wx") / F.col("w")
    # Sum over sampled rows of (x - mean)^2, from the sums of x and x^2.
    spread = F.col("xx_s") - F.lit(2.0) * mean * F.col("x_s") + F.col("n_s") * mean * mean
    variance = F.lit((1.0 - fraction) / fraction ** 2) * F.greatest(spread, F.lit(0.0))
    return sums.select(
        *keys, "sample_rows",
        F.round(mean, 2).alias("estimated_average_total_amount"),
        (F.sqrt(variance) / F.col("w")).alias("standard_error"),
        F.lit(fraction).alias("sample_fraction"))
