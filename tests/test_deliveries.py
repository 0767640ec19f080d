"""Tables kept delivery by delivery equal full rebuilds, also when a job stops on the way."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from lakehold.plans import deliveries, taxi
from lakehold.sources import lake as lakes
from lakehold.sources import landing
from lakehold.streaming import reports as stream_reports
from lakehold.streaming import trips
from tests.helpers import TRIP_TABLES, assert_same_rows


@pytest.fixture()
def zone(sf001, scratch_dir):
    """A landing zone with the five monthly files."""
    path = f"{scratch_dir}/zone"
    os.mkdir(path)
    for name in TRIP_TABLES:
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{path}/{name}.parquet")
    return path


@pytest.fixture()
def lake(spark, scratch_dir):
    return deliveries.trip_lake(spark, f"{scratch_dir}/lake")


def corrected(spark, sf001, scratch_dir) -> str:
    """March without its repeated rows, as a folder of files."""
    path = f"{scratch_dir}/again/tripdata_2023_03.parquet"
    spark.read.parquet(f"{sf001}/tripdata_2023_03.parquet").distinct().write.parquet(path)
    return path


def assert_rebuilt(spark, lake, files, rules=taxi.TRIP_RULES):
    """The three tables hold what the files give when they are read anew."""
    raw = landing.typed_rows(spark, landing.read_schemas(spark, files), taxi.BRONZE_SCHEMA)
    conformed = taxi.conform(raw)
    assert_same_rows(lake.read("raw").collect(), raw.collect())
    checked = deliveries.derive_partitions(deliveries.passing(conformed, rules), "pickup_datetime")
    assert_same_rows(lake.read("clean").collect(), checked.collect())
    failed = deliveries.failing(conformed, rules).select(*taxi.QUARANTINE_COLUMNS)
    assert_same_rows(lake.read("quarantine").collect(), failed.collect())


def test_a_delivery_that_comes_again_replaces_its_rows(spark, lake, zone, sf001, scratch_dir):
    first = deliveries.load_zone(lake, zone)
    assert first.number == 1 and deliveries.load_zone(lake, zone) == first
    again = corrected(spark, sf001, scratch_dir)
    for _ in range(2):
        state = deliveries.load_files(lake, [again])
        others = [p for p in landing.discover_files(spark, zone) if "_03" not in p]
        assert_rebuilt(spark, lake, [*others, again])
    assert state.rows("raw") == state.rows("clean") + state.rows("quarantine") < first.rows("raw")
    # A changed file in the zone is noticed and taken in.
    shutil.copyfile(f"{sf001}/tripdata_2023_01.parquet", f"{zone}/tripdata_2023_02.parquet")
    deliveries.load_zone(lake, zone)
    assert_rebuilt(spark, lake, landing.discover_files(spark, zone))


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_a_stop_between_any_two_writes_changes_nothing(spark, lake, zone, sf001, scratch_dir,
                                                       monkeypatch, writes):
    before = deliveries.load_zone(lake, zone)
    again = corrected(spark, sf001, scratch_dir)
    done = []

    def stopping(step):
        def run(*args, **kwargs):
            if len(done) == writes:
                raise KeyboardInterrupt
            done.append(1)
            return step(*args, **kwargs)
        return run

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(lakes.Lake, "write", stopping(lakes.Lake.write))
        patch.setattr(lakes.Lake, "commit", stopping(lakes.Lake.commit))
        deliveries.load_files(lake, [again])
    assert lake.state() == before
    assert_rebuilt(spark, lake, landing.discover_files(spark, zone))
    deliveries.load_files(lake, [again])
    assert lake.state().rows("raw") < before.rows("raw")


def test_released_trips_move_once(spark, lake, zone, monkeypatch):
    before = deliveries.load_zone(lake, zone)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(lakes.Lake, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        deliveries.release(lake, taxi.EMPTY_TRIP_RULES)
    assert lake.state() == before
    moved = lake.read("clean", parts=deliveries.release(lake, taxi.EMPTY_TRIP_RULES))
    assert moved.count() == lake.state().rows("clean") - before.rows("clean") > 0
    assert moved.where("passenger_count = 0").count() == moved.count()
    files = landing.discover_files(spark, zone)
    assert_rebuilt(spark, lake, files, taxi.EMPTY_TRIP_RULES)
    assert deliveries.release(lake, taxi.EMPTY_TRIP_RULES) == []
    assert_rebuilt(spark, lake, files, taxi.EMPTY_TRIP_RULES)


def test_an_earlier_load_comes_back_without_its_files(spark, lake, zone):
    files = landing.discover_files(spark, zone)
    loads = [deliveries.load_files(lake, [path]) for path in files]
    copies = f"{zone}-kept"
    shutil.copytree(zone, copies)
    for path in glob.glob(f"{zone}/*.parquet"):
        os.truncate(path, 0)  # the landed files can no longer be read
    restored = lake.restore(loads[2].number)
    assert lake.restore(loads[2].number) == restored
    kept = landing.discover_files(spark, copies)
    assert_rebuilt(spark, lake, kept[:3])
    deliveries.publish(lake)
    for name, table in (("raw", taxi.BRONZE_TABLE), ("clean", taxi.SILVER_TABLE),
                        ("quarantine", taxi.QUARANTINE_TABLE)):
        assert_same_rows(spark.table(table).collect(), lake.read(name).collect())
    months = spark.table(taxi.MONTHLY_VIEW).count()
    assert months == lake.read("clean").select("pickup_year", "pickup_month").distinct().count()
    deliveries.load_files(lake, kept[3:])
    assert_rebuilt(spark, lake, kept)
    assert spark.table(taxi.SILVER_TABLE).count() == restored.rows("clean")  # until published
    with pytest.raises(ValueError):
        lake.restore(99)


def test_a_lake_without_rows(spark, lake, sf001, scratch_dir):
    assert lake.state().number == 0 and lake.read("clean").isEmpty()
    assert deliveries.release(lake, taxi.TRIP_RULES) == []
    empty = f"{scratch_dir}/empty.parquet"
    spark.read.parquet(f"{sf001}/tripdata_2023_01.parquet").limit(0).write.parquet(empty)
    assert deliveries.load_files(lake, [empty]).rows("raw") == 0
    deliveries.publish(lake)
    assert spark.table(taxi.SILVER_TABLE).columns == deliveries.CLEAN_SCHEMA.names


def _months(lake, state=None):
    found = lake.files("clean", state).collect()
    return {(r.pickup_year, r.pickup_month): sum((r.pickup_year, r.pickup_month) == (q.pickup_year, q.pickup_month)
                                                 for q in found) for r in found}


def test_small_files_of_the_clean_stream_are_merged(spark, sf001, scratch_dir, monkeypatch):
    raw = trips.StreamPaths(f"{scratch_dir}/raw-progress", f"{scratch_dir}/raw")
    out = trips.StreamPaths(f"{scratch_dir}/progress", f"{scratch_dir}/lake")
    lake = deliveries.trip_lake(spark, out.output)
    assert trips.compact_clean(lake).number == 0  # nothing there yet

    def arrive(pattern):
        trips.bronze_stream(spark, sf001, raw, max_files_per_trigger=1, name_glob=pattern)
        trips.silver_stream(spark, raw.output, out, max_files_per_trigger=1)

    arrive("tripdata_*_0[1-4].parquet")
    before, rows = lake.state(), lake.read("clean").collect()
    assert max(_months(lake).values()) > 1
    with monkeypatch.context() as stopped:  # the job stops just before the change is recorded
        stopped.setattr(lakes.Lake, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            trips.compact_clean(lake)
    assert lake.state() == before
    merged = trips.compact_clean(lake)
    assert set(_months(lake).values()) == {1} and trips.compact_clean(lake) == merged
    assert_same_rows(lake.read("clean").collect(), rows)
    assert_same_rows(lake.read("clean", before).collect(), rows)  # for readers of the old state
    # The stream goes on, also in months that are merged already.
    arrive("tripdata_*.parquet")
    more = lake.read("clean").collect()
    assert len(more) > len(rows)
    trips.compact_clean(lake)
    assert set(_months(lake).values()) == {1}
    assert_same_rows(lake.read("clean").collect(), more)
    assert lake.state().rows("clean") == len(more)
    # A table without partitions, and one whose files are large for the limit.
    failed = lake.read("quarantine").collect()
    lake.compact("quarantine", lambda _: True, file_bytes=10_000)
    assert_same_rows(lake.read("quarantine").collect(), failed)


def test_report_of_merged_files(spark, sf001):
    got = stream_reports.clean_table_compaction(spark, sf001).collect()
    assert {r.files_after for r in got} == {1} and max(r.files_before for r in got) > 1
    clean = stream_reports.silver_stream_ingest(spark, sf001).groupBy("pickup_year", "pickup_month").count()
    assert {tuple(r)[:3] for r in got} == {tuple(r) for r in clean.collect()}
