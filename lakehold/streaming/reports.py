"""Entry points that run the streaming jobs incrementally over a data folder.

Each function takes ``(spark, data_dir)``, treats the folder's monthly trip files (or its fetch
log) as files landing one per micro-batch, processes everything available, and returns the
resulting table.  All but the raw table are built by a second stream that follows it.  Checkpoints and outputs live in a new folder below the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.plans import taxi
from lakehold.plans.deliveries import CLEAN, trip_lake
from lakehold.session import new_run_dir
from lakehold.sources.landing import most_files
from lakehold.streaming import trips
from lakehold.streaming import fetch_gate
from lakehold.streaming.trips import StreamPaths

# The loaded period; the watermarked counts ignore pickups outside it.
LOADED_PERIOD = ("2023-01-01 00:00:00", "2023-06-01 00:00:00")


def _paths(spark: SparkSession, purpose: str) -> StreamPaths:
    root = new_run_dir(spark, purpose)
    return StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def _stored_trips(spark: SparkSession, data_dir: str) -> str:
    """Path of a raw table built by appending each landed trip delivery as it arrives: a file, or a
    folder with all its files."""
    paths = _paths(spark, "bronze-stream")
    trips.bronze_stream(spark, data_dir, paths, name_glob=taxi.TRIP_FILE_GLOB,
                        max_files_per_trigger=most_files(spark, data_dir, taxi.TRIP_FILE_GLOB))
    return paths.output


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table built by appending each landed trip file as it arrives."""
    return trips.read_bronze_stream_table(spark, _stored_trips(spark, data_dir))


def _checked_trips(spark: SparkSession, data_dir: str, one_by_one: bool = False) -> str:
    """Path of the clean and quarantine tables built by checking trips as they arrive: all that are
    stored at once, or one delivery after another."""
    paths, raw = _paths(spark, "silver-stream"), _stored_trips(spark, data_dir)
    most = most_files(spark, raw, "batch_id=*") if one_by_one else None
    trips.silver_stream(spark, raw, paths, max_files_per_trigger=most)
    return paths.output


def silver_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table that the stream of checked trips leaves."""
    return trips.read_silver_stream_table(spark, _checked_trips(spark, data_dir))


def quarantine_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table that the stream of checked trips leaves."""
    return trips.read_quarantine_stream_table(spark, _checked_trips(spark, data_dir))


def clean_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files of each month of the streamed clean table, before and after its small files are
    merged."""
    lake = trip_lake(spark, _checked_trips(spark, data_dir, one_by_one=True))
    before = lake.state()
    after = trips.compact_clean(lake)
    old, new = (lake.files(CLEAN, state).groupBy("pickup_year", "pickup_month").agg(
        F.sum("rows").alias("rows"), F.count("*").alias(name))
        for state, name in ((before, "files_before"), (after, "files_after")))
    return new.join(old.drop("rows"), ["pickup_year", "pickup_month"]).select(
        "pickup_year", "pickup_month", "rows", "files_before", "files_after")


def stream_monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean amount per passing trip, kept up to date while trips arrive."""
    paths = _paths(spark, "monthly-avg-stream")
    trips.monthly_avg_stream(spark, _stored_trips(spark, data_dir), paths)
    return trips.read_monthly_avg(spark, paths.output)


def stream_hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing trips per one-hour pickup window, late rows accepted."""
    paths = _paths(spark, "hourly-count-stream")
    trips.hourly_count_stream(spark, _stored_trips(spark, data_dir), paths)
    return trips.read_hourly_counts(spark, paths.output)


def stream_windowed_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly passing-trip counts emitted once their window closes under a 2-hour watermark.

    The stored trips are read in one micro-batch: taken one by one, a later month that happens to
    come first would make all earlier ones late."""
    paths = _paths(spark, "watermark-count-stream")
    trips.windowed_count_watermark_stream(spark, _stored_trips(spark, data_dir), paths,
                                          period=LOADED_PERIOD)
    return trips.read_windowed_counts(spark, paths.output)


def fetch_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run fetch success decision maintained over the streamed attempt log."""
    paths = _paths(spark, "fetch-gate-stream")
    fetch_gate.fetch_gate_stream(spark, data_dir, paths, name_glob="fetch_attempts*.parquet")
    return fetch_gate.read_gate(spark, paths.output)
