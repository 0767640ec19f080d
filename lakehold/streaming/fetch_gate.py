"""The per-run fetch success decision, maintained while attempt-log lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakehold.functions.schemas import flat_schema
from lakehold.operators.fetch_log import SUCCESS, outcome
from lakehold.streaming.sinks import latest_rows, write_batch
from lakehold.streaming.sources import MAX_FILE_AGE
from lakehold.streaming.trips import StreamPaths

FETCH_LOG_SCHEMA = flat_schema(
    "attempt_id bigint, run_id bigint, file_name string, source_url string, "
    "destination string, attempt int, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "http_status int, bytes_written bigint, outcome string, error string")
GATE_SCHEMA = flat_schema(
    "run_id bigint, requested bigint, succeeded bigint, failed bigint, raises boolean")


def fetch_log_stream(spark: SparkSession, log_dir: str, name_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Attempt-log lines of every new log file in ``log_dir`` and its matching folders."""
    reader = (spark.readStream.schema(FETCH_LOG_SCHEMA).format("parquet")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{log_dir.rstrip('/')}/{name_glob}")


def fetch_gate_stream(spark: SparkSession, log_dir: str, paths: StreamPaths,
                      name_glob: str = "*.parquet", available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``requested, succeeded, failed, raises`` per run up to date as lines arrive.

    The state per run is the set of files it requested and the set it obtained; a run requests
    at most one source's months of one year, so both sets stay small.  Sets make repeated lines
    and retries count once, and a late line updates its run whenever it arrives (no watermark).
    """
    lines = fetch_log_stream(spark, log_dir, name_glob, max_files_per_trigger)
    ok = outcome().isin(*SUCCESS)
    agg = (lines.groupBy("run_id")
           .agg(F.collect_set("file_name").alias("files"),
                F.collect_set(F.when(ok, F.col("file_name"))).alias("ok_files"))
           .select("run_id", F.size("files").cast("bigint").alias("requested"),
                   F.size("ok_files").cast("bigint").alias("succeeded"))
           .withColumn("failed", F.col("requested") - F.col("succeeded"))
           .withColumn("raises", (F.col("requested") > 0) & (F.col("succeeded") == 0)))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.output, batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", paths.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_gate(spark: SparkSession, path: str) -> DataFrame:
    return latest_rows(spark, path, GATE_SCHEMA, ["run_id"])
