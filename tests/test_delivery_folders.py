"""Deliveries that are folders of several files give the same results as single files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lakehold.plans import extract
from lakehold.streaming import reports
from tests.helpers import TRIP_TABLES, assert_same_rows


@pytest.fixture(scope="module")
def folders(sf001, tmp_path_factory) -> str:
    """The monthly trip tables, each a folder of three files, and the taxi zones."""
    zone = tmp_path_factory.mktemp("folders")
    for name in TRIP_TABLES:
        rows = pq.read_table(f"{sf001}/{name}.parquet")
        os.makedirs(zone / f"{name}.parquet")
        (zone / f"{name}.parquet" / "_SUCCESS").touch()
        third = -(-len(rows) // 3)
        for k in range(3):
            pq.write_table(rows.slice(k * third, third), zone / f"{name}.parquet" / f"part-{k}.parquet")
    pq.write_table(pq.read_table(f"{sf001}/taxi_zones.parquet"), zone / "taxi_zones.parquet")
    return str(zone)


def test_clean_table_compaction(spark, sf001, folders):
    columns = ["pickup_year", "pickup_month", "rows", "files_after"]
    assert_same_rows(reports.clean_table_compaction(spark, folders).select(columns).collect(),
                     reports.clean_table_compaction(spark, sf001).select(columns).collect())


def test_extract_to_gold(spark, sf001, folders, scratch_dir):
    found = [extract.extract_to_gold(spark, source, "tripdata_{year}_{month}.parquet", 2023, 1, 5,
                                     f"{scratch_dir}/{k}", delay=0).collect()
             for k, source in enumerate((folders, sf001))]
    assert_same_rows(*found)
