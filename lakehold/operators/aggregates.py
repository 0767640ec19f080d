"""Grouped aggregates over trip tables.

All of them are plain ``groupBy(...).agg(...)`` plans: Spark aggregates partially inside every
task before the shuffle, so a hot key (one month, one zone) costs one partial row per task and
never concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.functions.periods import ntz_literal


def rounded_mean(value: str | Column, decimals: int = 2) -> Column:
    """Mean of the non-null values, rounded half away from zero; null when all are null."""
    return F.round(F.avg(value), decimals)


def filter_period(df: DataFrame, year: int, month: int, ts: str | None = "pickup_datetime",
                  year_col: str = "pickup_year", month_col: str = "pickup_month") -> DataFrame:
    """Rows of one year and month, selected by the partition columns.

    On a stored table this prunes partitions.  When ``ts`` is given, the equivalent half-open
    range on the timestamp is added as well; it is implied by the partition columns, changes no
    result, and lets a scan of unpartitioned files skip row groups by their min/max statistics.
    """
    out = df.where((F.col(year_col) == year) & (F.col(month_col) == month))
    if ts is not None:
        start = dt.datetime(year, month, 1)
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        out = out.where((F.col(ts) >= ntz_literal(start)) & (F.col(ts) < ntz_literal(end)))
    return out


def monthly_avg(df: DataFrame, value: str = "total_amount",
                keys: Sequence[str] = ("pickup_year", "pickup_month"),
                alias: str = "average_total_amount") -> DataFrame:
    """Mean of ``value`` per trip in each month, two decimals, ordered by the keys."""
    return df.groupBy(*keys).agg(rounded_mean(value).alias(alias)).orderBy(*keys)


def hourly_avg(df: DataFrame, ts: str = "pickup_datetime", value: str = "passenger_count",
               hour_col: str = "pickup_hour", alias: str = "average_passenger_count") -> DataFrame:
    """Mean of ``value`` for each hour of the day of ``ts``, two decimals, ordered by hour."""
    return (df.groupBy(F.hour(ts).alias(hour_col))
            .agg(rounded_mean(value).alias(alias))
            .orderBy(hour_col))


def partition_counts(df: DataFrame, keys: Sequence[str] = ("pickup_year", "pickup_month"),
                     alias: str = "rows") -> DataFrame:
    """Rows per partition key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def stray_partitions(df: DataFrame, first: tuple[int, int], last: tuple[int, int],
                     ts: str = "pickup_datetime",
                     keys: tuple[str, str] = ("pickup_year", "pickup_month")) -> DataFrame:
    """Partitions outside the inclusive period ``first``..``last`` (year, month), with their row
    count and first and last timestamp."""
    y, m = F.col(keys[0]), F.col(keys[1])
    index = y * 12 + m
    lo, hi = first[0] * 12 + first[1], last[0] * 12 + last[1]
    return (df.where((index < lo) | (index > hi))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_pickup"),
                 F.max(ts).alias("last_pickup")))


def hourly_avg_by_month(df: DataFrame, ts: str = "pickup_datetime",
                        value: str = "passenger_count",
                        keys: Sequence[str] = ("pickup_year", "pickup_month")) -> DataFrame:
    """Trips and mean ``value`` per month and hour of day."""
    return (df.groupBy(*keys, F.hour(ts).alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 rounded_mean(value).alias("average_passenger_count")))


def null_counts(df: DataFrame, columns: Sequence[str],
                keys: Sequence[str] = ("pickup_year", "pickup_month")) -> DataFrame:
    """Rows per key and, for each column, how many of them are null (``null_<column>``)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]
    return df.groupBy(*keys).agg(*aggs)
