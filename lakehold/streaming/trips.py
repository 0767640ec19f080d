"""Streaming trip jobs: raw ingest, check-and-split, and continuously updated aggregates.

The raw job stores the rows of trip files as they land; all others follow the table it stores,
which must exist when they start.  Every job keeps its progress and state in a checkpoint folder
and runs until stopped -- or, with ``available_now=True``, processes everything present and stops,
which is how a scheduled incremental run works.  A restart with the same checkpoint continues where
the last run ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakehold.functions.periods import instant_as_ntz, ntz_as_instant, ntz_literal
from lakehold.functions.schemas import flat_schema
from lakehold.operators.quality import passing
from lakehold.plans import taxi
from lakehold.plans.deliveries import CLEAN, QUARANTINE, trip_lake, write_checked
from lakehold.sources.lake import PART_COLUMN, Lake, State, part_of
from lakehold.sources.tables import read_stored
from lakehold.streaming.sinks import (
    append_batch,
    latest_rows,
    read_batches,
    write_batch,
)
from lakehold.streaming.sources import landed_rows, landing_file_stream, stored_row_stream

MONTHLY_AVG_SCHEMA = flat_schema(
    "pickup_year int, pickup_month int, average_total_amount double")
WINDOW_COUNT_SCHEMA = flat_schema(
    "window_start timestamp_ntz, window_end timestamp_ntz, trips bigint")


# What the record of a lake calls the stream of checked trips.
TRIP_STREAM = "checked trips"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output."""

    checkpoint: str
    output: str


# Partitions of the state store for aggregations whose state is bounded by time, not by volume
# (one row per month or per hour): a handful of partitions suffices at any data size.  The
# number is fixed in the checkpoint when a query first starts.
SMALL_STATE_PARTITIONS = 8


def _start(writer, available_now: bool, state_partitions: int | None = None,
           spark: SparkSession | None = None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None or spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def bronze_stream(spark: SparkSession, zone: str, paths: StreamPaths, available_now: bool = True,
                  max_files_per_trigger: int | None = None,
                  name_glob: str = "*.parquet") -> StreamingQuery:
    """Append the rows of each new trip file to the raw table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(landed_rows(batch, taxi.BRONZE_SCHEMA, zone, name_glob), paths.output, batch_id)

    files = landing_file_stream(spark, zone, name_glob, max_files_per_trigger)
    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return _finish(_start(writer, available_now), available_now)


def read_bronze_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw table a bronze stream has committed so far."""
    return read_batches(spark, path, taxi.BRONZE_SCHEMA)


def _conformed(spark: SparkSession, raw: str, max_files_per_trigger: int | None) -> DataFrame:
    return taxi.conform(stored_row_stream(spark, raw, taxi.BRONZE_SCHEMA, max_files_per_trigger))


def silver_stream(spark: SparkSession, raw: str, paths: StreamPaths, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the passing trips of the raw table to the clean table, partitioned by pickup year and
    month, and the failing ones with their reasons to quarantine.

    ``paths.output`` is a lake (:func:`lakehold.plans.deliveries.trip_lake`): one line of its record
    takes in both tables' rows of a micro-batch and the batch's number, so a batch that runs again
    after a stop neither loses nor repeats rows in either."""
    lake = trip_lake(spark, paths.output)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = lake.state()
        if before.progress.get(TRIP_STREAM, -1) >= batch_id:
            return
        source = f"{TRIP_STREAM} {batch_id}"
        parts = write_checked(lake, batch.withColumn(PART_COLUMN, part_of(F.lit(source))), {source: None})
        lake.commit(before, [], parts, {TRIP_STREAM: batch_id})

    writer = (_conformed(spark, raw, max_files_per_trigger).writeStream.foreachBatch(write)
              .option("checkpointLocation", paths.checkpoint))
    return _finish(_start(writer, available_now), available_now)


def compact_clean(lake: Lake) -> State:
    """Merge the files that the stream of checked trips has left in the clean table.

    The stream may go on afterwards; it must not run meanwhile, as one job at a time changes a lake."""
    return lake.compact(CLEAN, lambda source: source.startswith(TRIP_STREAM))


def read_silver_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean trips that :func:`silver_stream` has stored so far."""
    return trip_lake(spark, path).read(CLEAN)


def read_quarantine_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The failing trips that :func:`silver_stream` has stored so far."""
    return trip_lake(spark, path).read(QUARANTINE)


def _passing_conformed(spark: SparkSession, raw: str,
                       max_files_per_trigger: int | None) -> DataFrame:
    return passing(_conformed(spark, raw, max_files_per_trigger), taxi.TRIP_RULES)


def _changelog(paths: StreamPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.output, batch_id)

    return write


def monthly_avg_stream(spark: SparkSession, raw: str, paths: StreamPaths,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the mean amount per passing trip of every pickup month up to date.

    The running sum and count per month live in the state store of the checkpoint; each
    micro-batch emits only the months it changed.  Late rows update their own month, and no row
    is dropped (there is no watermark: the number of months is small and bounded by time).
    """
    rows = _passing_conformed(spark, raw, max_files_per_trigger)
    agg = (rows.groupBy(F.year("pickup_datetime").alias("pickup_year"),
                        F.month("pickup_datetime").alias("pickup_month"))
           .agg(F.round(F.avg("total_amount"), 2).alias("average_total_amount")))
    writer = (agg.writeStream.outputMode("update").foreachBatch(_changelog(paths))
              .option("checkpointLocation", paths.checkpoint))
    return _finish(_start(writer, available_now, SMALL_STATE_PARTITIONS, spark), available_now)


def read_monthly_avg(spark: SparkSession, path: str) -> DataFrame:
    return latest_rows(spark, path, MONTHLY_AVG_SCHEMA, ["pickup_year", "pickup_month"])


def hourly_count_stream(spark: SparkSession, raw: str, paths: StreamPaths,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count passing trips per one-hour pickup window, accepting late rows without limit.

    Without a watermark the window state is kept for every hour seen; that state grows with the
    time span covered (one small row per hour), not with the number of trips.
    """
    rows = _passing_conformed(spark, raw, max_files_per_trigger)
    agg = (rows.groupBy(F.window("pickup_datetime", "1 hour"))
           .agg(F.count(F.lit(1)).alias("trips"))
           .select(F.col("window.start").alias("window_start"),
                   F.col("window.end").alias("window_end"), "trips"))
    writer = (agg.writeStream.outputMode("update").foreachBatch(_changelog(paths))
              .option("checkpointLocation", paths.checkpoint))
    return _finish(_start(writer, available_now, SMALL_STATE_PARTITIONS, spark), available_now)


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    return latest_rows(spark, path, WINDOW_COUNT_SCHEMA, ["window_start"])


def windowed_count_watermark_stream(spark: SparkSession, raw: str, paths: StreamPaths,
                                    lateness: str = "2 hours", available_now: bool = True,
                                    max_files_per_trigger: int | None = None,
                                    period: tuple[str, str] | None = None) -> StreamingQuery:
    """Hourly passing-trip counts emitted once per window, when the watermark passes its end.

    Rows whose window has already been emitted (pickup older than the latest pickup seen minus
    ``lateness``) are dropped, which keeps the state bounded.  ``period`` (inclusive start,
    exclusive end, as timestamps) keeps stray dates far in the future from advancing the
    watermark past every real trip.  Output goes to Spark's exactly-once file sink.  The query's
    progress reports count the rows dropped as late (``numRowsDroppedByWatermark``).
    """
    rows = _passing_conformed(spark, raw, max_files_per_trigger)
    if period is not None:
        lo, hi = period
        rows = rows.where((F.col("pickup_datetime") >= ntz_literal(lo))
                          & (F.col("pickup_datetime") < ntz_literal(hi)))
    agg = (rows.withColumn("event_time", ntz_as_instant("pickup_datetime"))
           .withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", "1 hour"))
           .agg(F.count(F.lit(1)).alias("trips"))
           .select(instant_as_ntz("window.start").alias("window_start"),
                   instant_as_ntz("window.end").alias("window_end"), "trips"))
    writer = (agg.writeStream.format("parquet").outputMode("append")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    return _finish(_start(writer, available_now, SMALL_STATE_PARTITIONS, spark), available_now)


def read_windowed_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, WINDOW_COUNT_SCHEMA)
