"""Exactly-once table sinks for ``foreachBatch``, and readers of what streams have stored.

Spark runs a micro-batch again after a failure if its commit was not recorded, always with the
same input.  These sinks write each micro-batch into a partition tagged with its ``batch_id``,
which appears as a whole when the write commits: a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.sources.tables import read_stored

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch below ``path``, replacing what an earlier attempt wrote."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch below ``path`` unless an earlier attempt has committed it.

    Files never change once they are there, so that other streams can follow the table."""
    tags = T.StructType([T.StructField(BATCH_COLUMN, T.LongType())])
    if read_stored(df.sparkSession, path, tags).where(F.col(BATCH_COLUMN) == batch_id).isEmpty():
        write_batch(df, path, batch_id)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by these sinks, without the batch column."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return read_stored(spark, path, full).drop(BATCH_COLUMN)


def latest_rows(spark: SparkSession, path: str, schema: T.StructType,
                keys: Sequence[str]) -> DataFrame:
    """The current result of an update-mode aggregation whose changed rows were written per
    batch: for every key, the row of the latest batch that changed it."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = read_stored(spark, path, full).groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])
