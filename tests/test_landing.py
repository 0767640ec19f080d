"""Reading a landing zone whose files drift in names, order and widths."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakehold.plans import taxi, trip_reports
from lakehold.sources import landing
from tests.helpers import TRIP_TABLES, assert_same_rows, duckdb_over


@pytest.fixture()
def zone(sf001, scratch_dir):
    """The five monthly trip files, plus one with spaces in two names and a junk file."""
    for t in TRIP_TABLES:
        shutil.copyfile(f"{sf001}/{t}.parquet", f"{scratch_dir}/{t}.parquet")
    with open(f"{scratch_dir}/notes.txt", "w") as f:
        f.write("not data\n")
    return scratch_dir


def _rename(src: str, dst: str, mapping: dict[str, str]) -> None:
    table = pq.read_table(src)
    pq.write_table(table.rename_columns([mapping.get(n, n) for n in table.column_names]), dst)


def test_union_equals_all_rows(spark, sf001, zone):
    raw = taxi.raw_trips(spark, zone)
    assert raw.schema == taxi.BRONZE_SCHEMA
    con = duckdb_over(sf001, TRIP_TABLES)
    expected = con.execute(
        "SELECT * FROM tripdata_2023_01 UNION ALL BY NAME SELECT * FROM tripdata_2023_02 "
        "UNION ALL BY NAME SELECT * FROM tripdata_2023_03 UNION ALL BY NAME "
        "SELECT * FROM tripdata_2023_04 UNION ALL BY NAME SELECT * FROM tripdata_2023_05").fetchall()
    assert_same_rows(raw.collect(), expected)


def test_names_with_spaces_are_normalised(spark, sf001, zone):
    _rename(f"{sf001}/tripdata_2023_04.parquet", f"{zone}/tripdata_2023_04.parquet",
            {"Passenger_Count": "Passenger Count", "Total_Amount": "Total Amount"})
    raw = taxi.raw_trips(spark, zone)
    assert raw.columns == taxi.BRONZE_SCHEMA.names
    assert raw.count() == sum(pq.read_metadata(f"{sf001}/{t}.parquet").num_rows
                              for t in TRIP_TABLES)


def test_a_file_without_rows_is_reported(spark, sf001, zone):
    table = pq.read_table(f"{sf001}/tripdata_2023_02.parquet")
    pq.write_table(table.slice(0, 0), f"{zone}/tripdata_2023_02.parquet")
    for report, empty in ((trip_reports.bronze_file_counts, (0,)),
                          (trip_reports.dq_pass_rate_by_file, (0, 0, 0, None)),
                          (trip_reports.out_of_period_rows, (0, 0, 0, 0, 0))):
        rows = {r[0]: tuple(r[1:]) for r in report(spark, zone).collect()}
        assert sorted(rows) == sorted(TRIP_TABLES)
        assert rows.pop("tripdata_2023_02") == empty
        assert all(r[0] > 0 for r in rows.values())


def test_missing_column_fails(spark, sf001, zone):
    table = pq.read_table(f"{sf001}/tripdata_2023_02.parquet").drop(["extra"])
    pq.write_table(table, f"{zone}/tripdata_2023_02.parquet")
    with pytest.raises(landing.LandingSchemaError, match="extra: missing"):
        taxi.raw_trips(spark, zone)


def test_colliding_names_fail(spark, scratch_dir):
    pq.write_table(pa.table({"A B": [1], "a_b": [2]}), f"{scratch_dir}/tripdata_x.parquet")
    files = landing.read_schemas(spark, landing.discover_files(spark, scratch_dir))
    assert landing.schema_problems(files) == [("tripdata_x", "a_b", "collision")]
    with pytest.raises(landing.LandingSchemaError):
        landing.scan_files(spark, files)


def test_zone_without_parquet_fails(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as f:
        f.write("nothing here\n")
    with pytest.raises(ValueError, match="no file matching"):
        landing.discover_files(spark, scratch_dir)
    with pytest.raises(ValueError):
        landing.discover_files(spark, f"{scratch_dir}/does-not-exist")


def test_schema_report_and_conflicts(spark, sf01):
    report = trip_reports.landing_schema_report(spark, sf01).collect()
    assert len(report) == 5 * 19
    by = {(r.table_name, r.source_name): r for r in report}
    assert by[("tripdata_2023_02", "VendorID")].source_type == "int"
    assert by[("tripdata_2023_02", "VendorID")].bronze_type == "bigint"
    assert by[("tripdata_2023_02", "passenger_count")].bronze_type == "double"
    assert by[("tripdata_2023_03", "airport_fee")].position == 1
    assert by[("tripdata_2023_05", "VENDORID")].column_name == "vendorid"
    assert trip_reports.schema_conflict_check(spark, sf01).count() == 0


def test_file_counts_sum_to_raw(spark, sf01):
    counts = {r.table_name: r.rows for r in trip_reports.bronze_file_counts(spark, sf01).collect()}
    assert counts == {t: pq.read_metadata(f"{sf01}/{t}.parquet").num_rows for t in TRIP_TABLES}


def test_many_files_have_their_footers_read_by_tasks(spark, sf001, scratch_dir, monkeypatch):
    for t in TRIP_TABLES:
        shutil.copyfile(f"{sf001}/{t}.parquet", f"{scratch_dir}/{t}.parquet")
    paths = landing.discover_files(spark, scratch_dir)
    on_driver = landing.read_schemas(spark, paths)
    monkeypatch.setattr(landing, "DRIVER_FOOTER_LIMIT", 2)
    by_tasks = landing.read_schemas(spark, paths)
    assert [(f.path, f.schema) for f in by_tasks] == [(f.path, f.schema) for f in on_driver]


def test_schema_report_of_types_that_differ(spark, scratch_dir):
    """The same report for two files and for many."""
    price = pa.array([None], pa.decimal128(10, 2))
    first = pa.table({"Id": pa.array([1], pa.int32()), "price": price, "at": [1], "AT": [2]})
    later = pa.table({"id": ["2"], "Price": price, "at": [3]})
    pq.write_table(first, f"{scratch_dir}/tripdata_0.parquet")
    for files in (1, 70):
        for i in range(1, files + 1):
            pq.write_table(later, f"{scratch_dir}/tripdata_{i}.parquet")
        rows = trip_reports.landing_schema_report(spark, scratch_dir).collect()
        assert len(rows) == 4 + 3 * files
        assert {(r.column_name, r.source_type) for r in rows} == {
            ("id", "int"), ("id", "string"), ("price", "decimal(10,2)"), ("at", "bigint")}
        assert {(r.column_name, r.bronze_type) for r in rows} == {
            ("id", spark.sql("SELECT 1 AS c UNION ALL SELECT '1'").schema["c"].dataType
             .simpleString()), ("price", "decimal(10,2)"), ("at", "bigint")}


def test_conflicts_from_tasks_match_driver(spark, sf001, scratch_dir, monkeypatch):
    for t in TRIP_TABLES:
        shutil.copyfile(f"{sf001}/{t}.parquet", f"{scratch_dir}/{t}.parquet")
    table = pq.read_table(f"{sf001}/tripdata_2023_02.parquet").drop(["extra"])
    pq.write_table(table.append_column("bonus", pa.array([1] * table.num_rows)),
                   f"{scratch_dir}/tripdata_2023_02.parquet")
    _rename(f"{sf001}/tripdata_2023_04.parquet", f"{scratch_dir}/tripdata_2023_04.parquet",
            {"Passenger_Count": "passenger count", "Trip_Distance": "Passenger_Count"})
    on_driver = trip_reports.schema_conflict_check(spark, scratch_dir).collect()
    monkeypatch.setattr(landing, "DRIVER_FOOTER_LIMIT", 2)
    by_tasks = trip_reports.schema_conflict_check(spark, scratch_dir).collect()
    assert {tuple(r) for r in on_driver} == {
        ("tripdata_2023_02", "extra", "missing"), ("tripdata_2023_02", "bonus", "extra"),
        ("tripdata_2023_04", "trip_distance", "missing"),
        ("tripdata_2023_04", "passenger_count", "collision")}
    assert_same_rows(by_tasks, on_driver)


def test_schemas_are_reused_until_a_file_changes(spark, sf001, scratch_dir):
    for t in TRIP_TABLES:
        shutil.copyfile(f"{sf001}/{t}.parquet", f"{scratch_dir}/{t}.parquet")
    first = taxi.raw_trips(spark, scratch_dir).schema
    cached = {k for k in landing._SCHEMA_CACHE if k[0].endswith("tripdata_2023_02.parquet")
              and scratch_dir in k[0]}
    assert len(cached) == 1
    assert taxi.raw_trips(spark, scratch_dir).schema == first
    # A new delivery of the same file with another schema is read again.
    table = pq.read_table(f"{sf001}/tripdata_2023_01.parquet")
    pq.write_table(table, f"{scratch_dir}/tripdata_2023_02.parquet")
    files = landing.read_schemas(spark, *_listed(spark, scratch_dir))
    by_name = {f.name: f.schema for f in files}
    assert by_name["tripdata_2023_02.parquet"]["VendorID"].dataType.simpleString() == "bigint"


def _listed(spark, zone):
    listed = landing.discover_stamped(spark, zone)
    return [p for p, _ in listed], dict(listed)
