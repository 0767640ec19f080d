"""Counts that rise and fall over time: open intervals, and the stock that a place needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.functions.periods import ntz_literal

_HOUR = 3_600_000_000  # microseconds
_MINUTE = 60_000_000


def open_by_hour(df: DataFrame, start: str, end: str) -> DataFrame:
    """The peak and the mean number of intervals that are open in each clock hour.

    ``df`` has an interval per row, open from ``start`` up to but not including ``end`` (both
    ``timestamp_ntz``); rows whose end is not after their start are left out.  Returns
    ``hour_start``, ``peak`` (the most intervals open at any one instant of the hour) and ``mean`` (time
    open over one hour), for each hour in which an interval is open.

    Every interval is cut at full hours, so no count has to be carried from hour to hour and hours
    are swept in parallel; an interval costs a row for each hour that it touches.  Starts and ends
    are added up by instant first, so a busy hour is as many rows as it has different instants.
    """
    epoch = ntz_literal("1970-01-01 00:00:00")
    cut = df.select(F.timestamp_diff("MICROSECOND", epoch, F.col(start)).alias("begin"),
                    F.timestamp_diff("MICROSECOND", epoch, F.col(end)).alias("stop")).where(
        "stop > begin").withColumn("hour", F.explode(F.sequence(
            F.floor(F.col("begin") / _HOUR), F.floor((F.col("stop") - 1) / _HOUR))))
    opens = F.greatest("begin", F.col("hour") * _HOUR)
    closes = F.least("stop", (F.col("hour") + 1) * _HOUR)
    changes = cut.select("hour", F.inline(F.array(
        F.struct(opens.alias("at"), F.lit(1).alias("change"), (closes - opens).alias("open")),
        F.struct(closes.alias("at"), F.lit(-1).alias("change"),
                 F.lit(0).cast("long").alias("open"))))).groupBy("hour", "at").agg(
        F.sum("change").alias("change"), F.sum("open").alias("open"))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    return changes.withColumn("level", level).groupBy("hour").agg(
        F.max("level").alias("peak"), (F.sum("open") / F.lit(float(_HOUR))).alias("mean")).select(
        F.timestamp_add("HOUR", F.col("hour"), epoch).alias("hour_start"), "peak", "mean")


def stock_needed(moves: DataFrame) -> DataFrame:
    """The smallest stock with which each place gets through each day.

    ``moves`` has ``place``, ``at`` (``timestamp_ntz``), and the counts ``taken`` and ``brought`` at that
    moment; what is brought at the very moment of taking can be taken.  Rows without place or time are
    left out.  Returns ``place``, ``day``, ``taken``, ``brought`` and ``needed`` (at the day's start).

    Days are swept minute by minute in parallel: each minute yields its balance and its deepest
    point, and only those are carried on through the day."""
    epoch = ntz_literal("1970-01-01 00:00:00")
    balance = F.col("taken") - F.col("brought")
    totals = F.sum("taken").alias("taken"), F.sum("brought").alias("brought")
    timed = moves.where("place is not null and at is not null").select(
        "place", F.to_date("at").alias("day"), "taken", "brought",
        F.timestamp_diff("MICROSECOND", epoch, F.col("at")).alias("at"))
    moments = timed.withColumn("minute", F.col("at") - F.pmod("at", F.lit(_MINUTE))).groupBy(
        "place", "day", "minute", "at").agg(*totals)
    minute = Window.partitionBy("place", "day", "minute").orderBy("at")
    minutes = moments.withColumn("short", F.sum(balance).over(minute)).groupBy(
        "place", "day", "minute").agg(*totals, F.max("short").alias("short"))
    before = Window.partitionBy("place", "day").orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum(balance).over(before), F.lit(0))
    return minutes.withColumn("short", F.col("short") + carried).groupBy("place", "day").agg(
        *totals, F.greatest(F.max("short"), F.lit(0).cast("long")).alias("needed"))
