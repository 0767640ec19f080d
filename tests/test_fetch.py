"""Copying monthly files into a landing zone: skips, retries, partial success and failure."""

from __future__ import annotations

import filecmp
import io
import os
import shutil

import pytest
from pyspark.sql import functions as F

from lakehold.operators import fetch
from lakehold.plans import medallion
from lakehold.plans.extract import run_extract

PATTERN = "yellow_tripdata_{year}-{month}.parquet"


@pytest.fixture()
def source(sf001, scratch_dir):
    """A file:// source holding the five monthly trip files under the monthly file names."""
    src = f"{scratch_dir}/source"
    os.makedirs(src)
    for m in range(1, 6):
        shutil.copyfile(f"{sf001}/tripdata_2023_0{m}.parquet",
                        f"{src}/yellow_tripdata_2023-{m:02d}.parquet")
    return src


def _temp_files(zone):
    return [n for _, _, files in os.walk(zone) for n in files if n.startswith("temp_")]


def _extract(spark, source, zone, work, first, last, **kw):
    kw.setdefault("delay", 0)
    return {r.file_name: r for r in run_extract(spark, "file://" + source, PATTERN, 2023,
                                                first, last, zone, work, **kw).collect()}


def test_fetch_skip_and_partial_success(spark, source, scratch_dir):
    zone = f"{scratch_dir}/zone"
    first = _extract(spark, source, zone, f"{scratch_dir}/w1", 1, 5)
    assert {r.outcome for r in first.values()} == {"fetched"}
    for name in first:
        assert filecmp.cmp(f"{source}/{name}", f"{zone}/{name}", shallow=False)
    again = _extract(spark, source, zone, f"{scratch_dir}/w2", 1, 5)
    assert {r.outcome for r in again.values()} == {"skipped"}
    more = _extract(spark, source, zone, f"{scratch_dir}/w3", 1, 6)
    june = more["yellow_tripdata_2023-06.parquet"]
    assert (june.outcome, june.attempts) == ("failed", 3)
    assert "No such file" in june.error or "FileNotFound" in june.error
    assert not _temp_files(zone)


def test_retry_after_transient_failures(source, scratch_dir):
    calls = []

    def flaky(url, destination, timeout):
        calls.append(url)
        if len(calls) < 3:
            raise OSError("connection reset")  # made-up transient error for the test
        return fetch._copy_once(url, destination, timeout)

    dest = f"{scratch_dir}/zone/yellow_tripdata_2023-01.parquet"
    os.makedirs(os.path.dirname(dest))
    outcome = fetch.copy_with_retries(f"file://{source}/yellow_tripdata_2023-01.parquet", dest,
                                      retries=3, delay=0, opener=flaky)
    assert outcome[:2] == ("fetched", 3)
    assert os.path.getsize(dest) == outcome[2]
    zone = os.path.dirname(dest)
    assert [n for n in os.listdir(zone) if not n.startswith("_")] == [
        "yellow_tripdata_2023-01.parquet"]
    assert not _temp_files(zone)


def test_short_http_body_is_retried_and_never_lands(scratch_dir, monkeypatch):
    class Response(io.BytesIO):
        headers = {"Content-Length": "10"}

    bodies = [b"1234", b"12345678", b"0123456789"]
    monkeypatch.setattr(fetch, "_open_source", lambda url, timeout: Response(bodies.pop(0)))
    target = f"{scratch_dir}/a.parquet"
    outcome = fetch.copy_with_retries("http://files.example/a", target, retries=2, delay=0)
    assert outcome[:2] == ("failed", 2) and "8 of 10 bytes" in outcome[3]
    assert not os.path.exists(target) and not _temp_files(scratch_dir)
    assert fetch.copy_with_retries("http://files.example/a", target)[:3] == ("fetched", 1, 10)


def test_files_are_copied_by_several_tasks(spark, source, scratch_dir):
    files = spark.createDataFrame([(n, f"{source}/{n}", f"{scratch_dir}/{n}")
                                   for n in os.listdir(source)],
                                  "file_name string, url string, destination string").coalesce(1)
    tasks = fetch.fetch_files(files, delay=0).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_fetched_files_reach_the_gold_views(spark, source, scratch_dir):
    zone = f"{scratch_dir}/zone"
    _extract(spark, source, zone, f"{scratch_dir}/w", 1, 5)
    run = medallion.run_medallion(spark, zone, f"{scratch_dir}/lake")
    assert len(run.bronze.files) == 5
    assert spark.table("gold_monthly_avg_amount").count() >= 5


def test_an_empty_delivery_fails_by_name(spark, source):
    name = "yellow_tripdata_2023-02.parquet"
    open(f"{source}/{name}", "w").close()
    with pytest.raises(ValueError, match=name):
        medallion.run_bronze(spark, source, f"{source}/lake")
