"""Streaming jobs: files landing over several runs give the batch result, nothing lost or
repeated across restarts."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakehold.functions.periods import hour_start
from lakehold.operators import aggregates as agg
from lakehold.operators import fetch_log
from lakehold.operators.quality import failing
from lakehold.plans import taxi
from lakehold.sources import lake
from lakehold.streaming import reports as stream_reports
from lakehold.streaming import fetch_gate, sinks, trips
from lakehold.streaming.sources import stored_row_stream
from lakehold.streaming.trips import StreamPaths
from tests.helpers import assert_same_rows

FIRST, LATER = ["tripdata_2023_03", "tripdata_2023_01"], ["tripdata_2023_05",
                                                          "tripdata_2023_02",
                                                          "tripdata_2023_04"]


def _land(sf001, zone, tables):
    for t in tables:
        shutil.copyfile(f"{sf001}/{t}.parquet", f"{zone}/{t}.parquet")


@pytest.fixture()
def zone(scratch_dir):
    path = f"{scratch_dir}/zone"
    os.makedirs(path)
    return path


def _store(spark, zone, scratch_dir, max_files=1):
    """Append what has landed to the raw table and return its path."""
    paths = StreamPaths(f"{scratch_dir}/cp-raw", f"{scratch_dir}/raw")
    trips.bronze_stream(spark, zone, paths, max_files_per_trigger=max_files)
    return paths.output


def _batch_conformed(spark, sf001):
    return taxi.conform(taxi.raw_trips(spark, sf001))


def test_bronze_stream_over_two_runs(spark, sf001, zone, scratch_dir):
    paths = StreamPaths(f"{scratch_dir}/cp", f"{scratch_dir}/bronze")
    _land(sf001, zone, FIRST)
    trips.bronze_stream(spark, zone, paths, max_files_per_trigger=1)
    assert trips.read_bronze_stream_table(spark, paths.output).count() == sum(
        pq.read_metadata(f"{sf001}/{t}.parquet").num_rows for t in FIRST)
    _land(sf001, zone, LATER)
    trips.bronze_stream(spark, zone, paths, max_files_per_trigger=2)
    trips.bronze_stream(spark, zone, paths)
    got = trips.read_bronze_stream_table(spark, paths.output)
    assert got.schema == taxi.BRONZE_SCHEMA
    assert_same_rows(got.collect(), taxi.raw_trips(spark, sf001).collect())


def test_checked_stream_matches_batch(spark, sf001, zone, scratch_dir):
    silver = StreamPaths(f"{scratch_dir}/cp-s", f"{scratch_dir}/silver")
    assert trips.read_silver_stream_table(spark, silver.output).isEmpty()
    for landed in (FIRST, LATER):
        _land(sf001, zone, landed)
        raw = _store(spark, zone, scratch_dir)
        trips.silver_stream(spark, raw, silver, max_files_per_trigger=2)
    _assert_checked(spark, sf001, silver.output)
    folders = [d for d, _, files in os.walk(f"{silver.output}/clean")
               if any(f.endswith(".parquet") for f in files)]
    assert folders and all(re.search(r"/pickup_year=\d+/pickup_month=\d+$", d) for d in folders)


def _assert_checked(spark, sf001, output):
    conformed = _batch_conformed(spark, sf001)
    assert_same_rows(trips.read_silver_stream_table(spark, output).collect(),
                     taxi.clean(conformed).select(*taxi.SILVER_COLUMNS).collect())
    assert_same_rows(trips.read_quarantine_stream_table(spark, output).collect(),
                     failing(conformed, taxi.TRIP_RULES).select(*taxi.QUARANTINE_COLUMNS)
                     .collect())


@pytest.mark.parametrize("stop_at", ["quarantine", "after"])
def test_a_stop_within_a_batch_neither_loses_nor_repeats_rows(spark, sf001, zone, scratch_dir,
                                                              monkeypatch, stop_at):
    _land(sf001, zone, FIRST + LATER)
    raw = _store(spark, zone, scratch_dir)
    silver = StreamPaths(f"{scratch_dir}/cp-s", f"{scratch_dir}/silver")
    write, commit = lake.Lake.write, lake.Lake.commit

    def stopping_write(self, name, *args):  # made-up failures for the test
        if name == stop_at:
            raise RuntimeError("driver lost")
        return write(self, name, *args)

    def stopping_commit(self, *args):
        commit(self, *args)
        raise RuntimeError("driver lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="driver lost"):
        patch.setattr(lake.Lake, "write", stopping_write)
        patch.setattr(lake.Lake, "commit", stopping_commit)
        trips.silver_stream(spark, raw, silver)
    trips.silver_stream(spark, raw, silver)
    _assert_checked(spark, sf001, silver.output)


def test_repeated_batches_do_not_repeat_rows(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "v int")
    replaced, appended = f"{scratch_dir}/r", f"{scratch_dir}/a"
    for write, out in ((sinks.write_batch, replaced), (sinks.append_batch, appended)):
        write(df, out, 0)
        write(df.where("v = 1"), out, 1)
        before = sorted(os.listdir(f"{out}/batch_id=1"))
        write(df.where("v = 1"), out, 1)
        assert sorted(r.v for r in sinks.read_batches(spark, out, df.schema).collect()) == [1, 1, 2]
    assert sorted(os.listdir(f"{appended}/batch_id=1")) == before


def test_stored_trips_are_read_by_spark_with_few_columns(spark, sf001, zone, scratch_dir):
    _land(sf001, zone, FIRST)
    raw = _store(spark, zone, scratch_dir)
    rows = taxi.conform(stored_row_stream(spark, raw, taxi.BRONZE_SCHEMA))
    query = (rows.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/cp")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    plan = query._jsq.explainInternal(True)
    seen = plan.split("== Physical Plan ==")[-1]
    assert "FileScan parquet" in seen and "Python" not in seen and "InArrow" not in seen
    assert "total_amount" in seen and "tolls_amount" not in seen


def test_empty_delivery_fails_by_name(spark, sf001, zone, scratch_dir):
    _land(sf001, zone, FIRST)
    open(f"{zone}/tripdata_2023_02.parquet", "w").close()
    with pytest.raises(Exception, match="tripdata_2023_02"):
        _store(spark, zone, scratch_dir)


def test_stream_aggregates_match_batch(spark, sf001, zone, scratch_dir):
    monthly = StreamPaths(f"{scratch_dir}/cp-m", f"{scratch_dir}/monthly")
    hourly = StreamPaths(f"{scratch_dir}/cp-h", f"{scratch_dir}/hourly")
    for landed in (FIRST, LATER):
        _land(sf001, zone, landed)
        raw = _store(spark, zone, scratch_dir)
        trips.monthly_avg_stream(spark, raw, monthly, max_files_per_trigger=2)
        trips.hourly_count_stream(spark, raw, hourly, max_files_per_trigger=2)
    silver = taxi.clean(_batch_conformed(spark, sf001))
    assert_same_rows(trips.read_monthly_avg(spark, monthly.output).collect(),
                     agg.monthly_avg(silver).collect())
    expected = (silver.groupBy(hour_start("pickup_datetime").alias("s"))
                .agg(F.count(F.lit(1)).alias("trips"))
                .select("s", F.timestamp_add("HOUR", F.lit(1), "s"), "trips"))
    assert_same_rows(trips.read_hourly_counts(spark, hourly.output).collect(), expected.collect())


def _trip_file(path, pickups):
    n = len(pickups)
    table = pa.table({
        "VendorID": pa.array([1] * n, pa.int64()),
        "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=10) for p in pickups],
                                          pa.timestamp("us")),
        **{name: pa.array([1.0] * n, pa.float64()) for name in
           ["passenger_count", "trip_distance", "RatecodeID"]},
        "store_and_fwd_flag": pa.array(["N"] * n),
        **{name: pa.array([1] * n, pa.int64()) for name in
           ["PULocationID", "DOLocationID", "payment_type"]},
        **{name: pa.array([10.0] * n, pa.float64()) for name in
           ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]},
    })
    pq.write_table(table, path)


def test_watermark_drops_rows_older_than_the_emitted_windows(spark, zone, scratch_dir):
    paths = StreamPaths(f"{scratch_dir}/cp", f"{scratch_dir}/out")
    base = dt.datetime(2023, 5, 1)
    _trip_file(f"{zone}/tripdata_a.parquet",
               [base + dt.timedelta(hours=h, minutes=5) for h in (1, 2, 9)])
    trips.windowed_count_watermark_stream(spark, _store(spark, zone, scratch_dir), paths,
                                          lateness="2 hours")
    # Pickups at 06:xx are older than the watermark (09:05 - 2 h) and are dropped; 08:xx is not.
    _trip_file(f"{zone}/tripdata_b.parquet",
               [base + dt.timedelta(hours=6, minutes=1), base + dt.timedelta(hours=8, minutes=1),
                base + dt.timedelta(hours=14)])
    trips.windowed_count_watermark_stream(spark, _store(spark, zone, scratch_dir), paths,
                                          lateness="2 hours")
    got = {(r.window_start.hour, r.trips) for r in trips.read_windowed_counts(spark, paths.output)
           .collect()}
    assert (1, 1) in got and (2, 1) in got and (8, 1) in got
    assert all(h != 6 for h, _ in got)


def test_fetch_gate_stream_with_late_and_repeated_lines(spark, sf001, scratch_dir):
    log = pq.read_table(f"{sf001}/fetch_attempts.parquet")
    log_dir = f"{scratch_dir}/log"
    os.makedirs(log_dir)
    half = log.num_rows // 2
    # Lines arrive out of order, and the first half arrives twice.
    pq.write_table(log.slice(half), f"{log_dir}/fetch_attempts_1.parquet")
    paths = StreamPaths(f"{scratch_dir}/cp", f"{scratch_dir}/gate")
    fetch_gate.fetch_gate_stream(spark, log_dir, paths)
    pq.write_table(log.slice(0, half), f"{log_dir}/fetch_attempts_2.parquet")
    pq.write_table(log.slice(0, half), f"{log_dir}/fetch_attempts_3.parquet")
    fetch_gate.fetch_gate_stream(spark, log_dir, paths)
    expected = fetch_log.landing_gate(spark.read.parquet(f"{sf001}/fetch_attempts.parquet"))
    assert_same_rows(fetch_gate.read_gate(spark, paths.output).collect(), expected.collect())


def test_restart_after_a_crash_before_a_batch_is_recorded(spark, sf001, zone, scratch_dir,
                                                          monkeypatch):
    _land(sf001, zone, FIRST + LATER)
    original, calls = trips.append_batch, []

    def crash_after_second_write(df, path, batch_id):
        original(df, path, batch_id)
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("driver lost")  # made-up failure for the test

    monkeypatch.setattr(trips, "append_batch", crash_after_second_write)
    with pytest.raises(Exception, match="driver lost"):
        _store(spark, zone, scratch_dir)
    silver = StreamPaths(f"{scratch_dir}/cp-s", f"{scratch_dir}/silver")
    trips.silver_stream(spark, f"{scratch_dir}/raw", silver)
    monkeypatch.undo()
    raw = _store(spark, zone, scratch_dir)
    trips.silver_stream(spark, raw, silver)
    assert_same_rows(trips.read_silver_stream_table(spark, silver.output).collect(),
                     taxi.clean(_batch_conformed(spark, sf001)).select(*taxi.SILVER_COLUMNS)
                     .collect())


def test_old_file_landing_late_is_not_skipped(spark, sf001, zone, scratch_dir):
    import os
    import time

    paths = StreamPaths(f"{scratch_dir}/cp", f"{scratch_dir}/bronze")
    _land(sf001, zone, ["tripdata_2023_01"])
    trips.bronze_stream(spark, zone, paths)
    _land(sf001, zone, ["tripdata_2023_02"])
    old = time.time() - 400 * 86400
    os.utime(f"{zone}/tripdata_2023_02.parquet", (old, old))
    trips.bronze_stream(spark, zone, paths)
    expected = sum(pq.read_metadata(f"{sf001}/{t}.parquet").num_rows
                   for t in ("tripdata_2023_01", "tripdata_2023_02"))
    assert trips.read_bronze_stream_table(spark, paths.output).count() == expected


def test_windowed_counts_do_not_depend_on_file_times(spark, sf001):
    """All files wait at once; each closed window has the same trips as the running counts."""
    closed = {r.window_start: r.trips for r in
              stream_reports.stream_windowed_counts_watermark(spark, sf001).collect()}
    running = {r.window_start: r.trips for r in
               stream_reports.stream_hourly_trip_counts(spark, sf001).collect()}
    assert all(running[start] == n for start, n in closed.items())
    assert {start.month for start in closed} >= {1, 2, 3, 4, 5}
