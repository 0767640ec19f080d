"""Results kept in shared storage between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.session import new_run_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return a reader of it.

    Later steps read the stored rows instead of computing them again, also after the loss of an
    executor."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drawn(docs: DataFrame, most: int) -> DataFrame:
    """The rows of at most ``most`` documents, drawn by the hash of their ids.

    Only ids are sorted and sent to all tasks; texts stay where they are."""
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")
