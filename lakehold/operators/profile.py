"""What the columns of a table hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)


#: Registers of a column's summary of distinct values, as a power of two: about 0.8% standard error.
_REGISTERS = 14

#: Quantiles that stand for a column's distribution; shares read off them are off by 0.2% at most.
_QUANTILES = 400


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: ``column_name``, ``position`` (from 1), ``nulls``,
    ``distinct_values`` (of values that are not null; off by about 1%, all others are exact), for numbers ``min_number``, ``max_number`` and ``not_positive``
    (values of zero or less), for times ``min_time`` and ``max_time``.

    One pass over the table keeps a summary of fixed size for each column; tasks send only these.
    Figures that do not apply are null, and so are the extremes of a column without values."""

    def summary(position: int, field: T.StructField) -> Column:
        column, nothing = F.col(f"`{field.name}`"), F.lit(None)
        number, time = isinstance(field.dataType, T.NumericType), isinstance(field.dataType, _TIMES)
        # Zero and minus zero are one value.
        value = F.when(column == 0, F.lit(0).cast(field.dataType)).otherwise(column) if number else column
        return F.struct(
            F.lit(field.name).alias("column_name"), F.lit(position).alias("position"),
            F.count_if(column.isNull()).alias("nulls"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(
                F.when(column.isNotNull(), F.xxhash64(value)), _REGISTERS)), F.lit(0))
            .alias("distinct_values"),
            (F.min(value) if number else nothing).cast("double").alias("min_number"),
            (F.max(value) if number else nothing).cast("double").alias("max_number"),
            (F.count_if(column <= 0) if number else nothing).cast("bigint").alias("not_positive"),
            (F.min(column) if time else nothing).cast("timestamp_ntz").alias("min_time"),
            (F.max(column) if time else nothing).cast("timestamp_ntz").alias("max_time"))

    summaries = [summary(i, field) for i, field in enumerate(df.schema.fields, 1)]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def number_drift(df: DataFrame, deliveries: DataFrame, name: str) -> DataFrame:
    """How far each number column of ``df`` differs from delivery to delivery.

    The column ``name`` tells which delivery a row came with; ``deliveries`` lists them all, also those
    without rows, and their names sort in order of time.  Returns a row for each delivery but the first and each
    number column: ``name``, ``column_name``, ``null_share`` and ``previous_null_share`` (exact; null without
    rows), and ``drift``, the largest difference, over all numbers x, between the two deliveries' shares of values
    that are x or less (off by less than 0.01; null if either has no values).  NaN is above every number.

    One pass keeps a bounded summary for each delivery and column; the rest works on those."""
    points = F.array(*[F.lit((k + 0.5) / _QUANTILES) for k in range(_QUANTILES)])

    def summary(column: str) -> Column:
        value = F.col(f"`{column}`").cast("double")
        number = F.when(~F.isnan(value), value)
        return F.struct(F.lit(column).alias("column_name"), F.count("*").alias("rows"),
                        F.count(value).alias("known"), F.count(number).alias("numbers"),
                        F.percentile_approx(number, points, 10_000).alias("quantiles"))

    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    found = df.groupBy(name).agg(F.array(*map(summary, columns)).alias("s")).select(name, F.inline("s"))
    every = deliveries.select(name, F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    in_time = Window.partitionBy("column_name").orderBy(name)
    now = F.struct("rows", "known", "numbers", "quantiles")
    pairs = every.join(found, [name, "column_name"], "left").select(
        name, "column_name", now.alias("now"), F.lag(now).over(in_time).alias("before"),
        F.row_number().over(in_time).alias("nth")).where("nth > 1")

    def share(side: str) -> Column:
        return F.try_divide(F.col(f"{side}.rows") - F.col(f"{side}.known"), F.col(f"{side}.rows"))

    def steps(side: str, sign: int) -> Column:
        step = sign * F.try_divide(F.col(f"{side}.numbers"), F.col(f"{side}.known")) / _QUANTILES
        return F.coalesce(F.transform(f"{side}.quantiles", lambda v: F.struct(
            v.alias("value"), step.alias("step"))), F.array().cast("array<struct<value:double,step:double>>"))

    start = F.array(F.struct(F.lit(None).cast("double").alias("value"), F.lit(0.0).alias("step")))
    keys = [name, "column_name", "null_share", "previous_null_share", "comparable"]
    changes = pairs.select(
        name, "column_name", share("now").alias("null_share"), share("before").alias("previous_null_share"),
        F.coalesce((F.col("now.known") > 0) & (F.col("before.known") > 0), F.lit(False)).alias("comparable"),
        F.inline(F.concat(start, steps("now", 1), steps("before", -1)))).groupBy(*keys, "value").agg(
        F.sum("step").alias("step"))
    upto = F.sum("step").over(Window.partitionBy(name, "column_name").orderBy("value"))
    return changes.withColumn("apart", F.abs(upto)).groupBy(*keys).agg(F.max("apart").alias("apart")).select(
        *keys[:-1], F.when(F.col("comparable"), F.least("apart", F.lit(1.0))).alias("drift"))
