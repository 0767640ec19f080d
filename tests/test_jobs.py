"""The raw, clean and gold jobs: stored tables, catalog names, reruns and failures."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from lakehold.operators import aggregates as agg
from lakehold.plans import medallion, taxi, trip_reports
from lakehold.sources import tables
from tests.helpers import TRIP_TABLES, assert_same_rows


@pytest.fixture()
def zone(sf001, scratch_dir):
    path = f"{scratch_dir}/landing"
    os.makedirs(path)
    for t in TRIP_TABLES:
        shutil.copyfile(f"{sf001}/{t}.parquet", f"{path}/{t}.parquet")
    return path


def _raw_rows(sf001):
    return sum(pq.read_metadata(f"{sf001}/{t}.parquet").num_rows for t in TRIP_TABLES)


def test_refresh_counts_tables_and_views(spark, sf001, zone, scratch_dir):
    run = medallion.run_medallion(spark, zone, f"{scratch_dir}/lake")
    counts = run.counts(spark).first()
    assert counts.bronze_rows == _raw_rows(sf001)
    assert counts.silver_rows + counts.quarantine_rows == counts.bronze_rows
    assert spark.table(taxi.BRONZE_TABLE).count() == counts.bronze_rows
    assert spark.table(taxi.SILVER_TABLE).count() == counts.silver_rows
    assert spark.table(taxi.QUARANTINE_TABLE).count() == counts.quarantine_rows
    monthly = spark.table(taxi.MONTHLY_VIEW).collect()
    expected = agg.monthly_avg(run.silver.silver.read(spark)).collect()
    assert_same_rows(monthly, expected, ordered=True)
    assert spark.table(taxi.HOURLY_VIEW).count() == 24


def test_rerun_gives_the_same_tables(spark, zone, scratch_dir):
    lake = f"{scratch_dir}/lake"
    first = medallion.run_medallion(spark, zone, lake)
    silver_first = first.silver.silver.read(spark).collect()
    second = medallion.run_medallion(spark, zone, lake)
    assert first.counts(spark).collect() == second.counts(spark).collect()
    assert_same_rows(spark.table(taxi.SILVER_TABLE).collect(), silver_first)
    assert second.silver.silver.path != first.silver.silver.path


def test_clean_table_layout_and_pruning(spark, zone, scratch_dir):
    run = medallion.run_medallion(spark, zone, f"{scratch_dir}/lake")
    silver = spark.table(taxi.SILVER_TABLE)
    assert [f.name for f in silver.schema.fields][-2:] == ["pickup_year", "pickup_month"]
    may = agg.filter_period(silver, 2023, 5)
    plan = may._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_month" in plan
    months = {(r.pickup_year, r.pickup_month) for r in
              run.silver.silver.read(spark).select("pickup_year", "pickup_month").collect()}
    assert (2023, 5) in months and all(y and m for y, m in months)


def test_failure_between_writes_keeps_previous_tables(spark, zone, scratch_dir, monkeypatch):
    lake = f"{scratch_dir}/lake"
    good = medallion.run_medallion(spark, zone, lake)
    original = tables.write_table

    def failing_write(df, name, root, partition_by=(), fmt="parquet", rebalance=False,
                      sort_within=()):
        if name == taxi.QUARANTINE_TABLE:
            raise RuntimeError("storage went away")
        return original(df, name, root, partition_by, fmt, rebalance, sort_within)

    monkeypatch.setattr(medallion, "write_table", failing_write)
    with pytest.raises(RuntimeError, match="storage went away"):
        medallion.run_silver(spark, good.bronze.table.path, lake)
    monkeypatch.undo()
    assert spark.table(taxi.SILVER_TABLE).count() == good.silver.silver.rows
    assert spark.table(taxi.QUARANTINE_TABLE).count() == good.silver.quarantine.rows
    rerun = medallion.run_silver(spark, good.bronze.table.path, lake,
                                 expected_rows=good.bronze.table.rows)
    assert (rerun.silver.rows, rerun.quarantine.rows) == (good.silver.silver.rows,
                                                          good.silver.quarantine.rows)


def test_clean_run_after_dirty_one_empties_quarantine(spark, zone, scratch_dir):
    lake = f"{scratch_dir}/lake"
    medallion.run_medallion(spark, zone, lake)
    clean_only = spark.table(taxi.SILVER_TABLE).drop("pickup_year", "pickup_month")
    bronze_like = clean_only.select(
        clean_only["vendor_id"].cast("bigint").alias("vendorid"),
        clean_only["pickup_datetime"].alias("tpep_pickup_datetime"),
        clean_only["dropoff_datetime"].alias("tpep_dropoff_datetime"),
        clean_only["passenger_count"].cast("double").alias("passenger_count"),
        clean_only["total_amount"].alias("total_amount"))
    version = tables.write_table(bronze_like, "clean_bronze", f"{scratch_dir}/clean-bronze")
    dirty_quarantine = spark.table(taxi.QUARANTINE_TABLE).count()
    kept = medallion.run_silver(spark, version.path, lake, expected_rows=version.rows,
                                keep_quarantine_when_clean=True)
    assert kept.quarantine.rows == 0
    assert spark.table(taxi.QUARANTINE_TABLE).count() == dirty_quarantine > 0
    run = medallion.run_silver(spark, version.path, lake, expected_rows=version.rows)
    assert run.quarantine.rows == 0
    assert spark.table(taxi.QUARANTINE_TABLE).count() == 0
    assert spark.table(taxi.SILVER_TABLE).count() == version.rows


def test_empty_write_reads_back_with_schema(spark, scratch_dir):
    df = spark.createDataFrame([], "a int, pickup_year int, pickup_month int")
    version = tables.write_table(df, "empty_t", f"{scratch_dir}/empty",
                                 partition_by=["pickup_year", "pickup_month"])
    assert version.rows == 0
    assert version.read(spark).count() == 0
    tables.register_table(spark, version)
    assert spark.table("empty_t").count() == 0


def test_clean_job_with_rules_and_columns_of_its_own(spark, scratch_dir):
    import datetime as dt

    from lakehold.functions import rules
    from lakehold.operators.conform import ColumnSpec

    t = dt.datetime(2024, 2, 3, 4, 5)
    raw = spark.createDataFrame([(1, t, 5.0), (2, t, None), (3, None, 1.0)],
                                "reading_id bigint, taken_at timestamp_ntz, level double")
    version = tables.write_table(raw, "readings_raw", f"{scratch_dir}/raw")
    spec = medallion.CleanSpec(
        columns=(ColumnSpec("reading_id", "reading_id", "int"),
                 ColumnSpec("taken_at", "taken_at"), ColumnSpec("level", "level")),
        rules=(rules.not_null("missing_level", "level"),
               rules.not_null("missing_time", "taken_at")),
        partition_source="taken_at", partition_columns=("year", "month"),
        clean_table="readings", quarantine_table="readings_quarantine")
    run = medallion.run_silver(spark, version.path, f"{scratch_dir}/lake", expected_rows=3,
                               spec=spec)
    assert [tuple(r) for r in spark.table("readings").collect()] == [(1, t, 5.0, 2024, 2)]
    assert sorted((r.reading_id, r.dq_failures) for r in
                  spark.table("readings_quarantine").collect()) == [(2, "missing_level"),
                                                                    (3, "missing_time")]


def test_monthly_totals_count_outliers_apart(spark, zone):
    clean = trip_reports._silver(spark, zone).select("pickup_year", "pickup_month", "total_amount")
    rows = {}
    for year, month, amount in clean.collect():
        rows.setdefault((year, month), []).append(amount)
    for r in trip_reports.silver_monthly_totals(spark, zone).collect():
        amounts = rows.pop((r.pickup_year, r.pickup_month))
        known = [a for a in amounts if a is not None]
        assert r.trips == len(amounts)
        assert r.outlier_trips == sum(a > 1000 for a in known)
        assert abs(r.outlier_amount - sum(a for a in known if a > 1000)) < 1e-3
        assert abs(r.total_amount - sum(known)) < 1e-3
    assert not rows
