"""Raw, clean and quarantined trips, kept delivery by delivery.

The jobs of :mod:`lakehold.plans.medallion` build the three tables anew from all files of a zone.
These keep them in a :class:`~lakehold.sources.lake.Lake` instead: each file that is loaded
replaces what an earlier delivery of the same name brought, the tables can go back to an earlier load,
and quarantined trips can be judged again when a rule changes.  After every change the tables
hold what a full rebuild would give.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.periods import derive_partitions
from lakehold.functions.rules import Rule
from lakehold.functions.schemas import flat_schema
from lakehold.operators.quality import failing, passing
from lakehold.plans import taxi
from lakehold.plans.medallion import save_gold_views
from lakehold.sources.lake import PART_COLUMN, Lake, LakeTable, Part, State, part_of
from lakehold.sources.landing import discover_stamped, read_schemas, typed_rows

RAW, CLEAN, QUARANTINE = "raw", "clean", "quarantine"
_CONFORMED = ("vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
              "passenger_count int, total_amount double")
CLEAN_SCHEMA = flat_schema(f"{_CONFORMED}, pickup_month int, pickup_year int")
QUARANTINE_SCHEMA = flat_schema(f"{_CONFORMED}, dq_failures string, dq_status string")


def trip_lake(spark: SparkSession, root: str) -> Lake:
    """The lake of the three trip tables below ``root``."""
    return Lake(spark, root, [
        LakeTable(RAW, taxi.BRONZE_SCHEMA, catalog_name=taxi.BRONZE_TABLE),
        LakeTable(CLEAN, CLEAN_SCHEMA, taxi.PARTITION_COLUMNS, ("pickup_datetime",), taxi.SILVER_TABLE),
        LakeTable(QUARANTINE, QUARANTINE_SCHEMA, catalog_name=taxi.QUARANTINE_TABLE)])


def write_checked(lake: Lake, conformed: DataFrame, stamps: Mapping[str, str | None],
                  rules: Sequence[Rule] = taxi.TRIP_RULES) -> list[Part]:
    """Write conformed trips, with their ``part``, to the clean and the quarantine table."""
    clean = derive_partitions(passing(conformed, rules), "pickup_datetime")
    return [*lake.write(CLEAN, clean, stamps),
            *lake.write(QUARANTINE, failing(conformed, rules), stamps)]


def load_files(lake: Lake, paths: Sequence[str], rules: Sequence[Rule] = taxi.TRIP_RULES,
               stamps: Mapping[str, str] | None = None) -> State:
    """Take in delivered trip files; each replaces all that an earlier one of its name brought.

    A delivery is a Parquet file or a folder of them, and its name is the last step of its path
    without ``.parquet``.  ``stamps`` gives the deliveries' versions by path."""
    before = lake.state()
    if not paths:
        return before
    files = read_schemas(lake.spark, list(paths))
    versions = {f.table_name: (stamps or {}).get(f.path) for f in files}
    if len(versions) < len(files):
        raise ValueError("two of the deliveries have the same name")
    rows = typed_rows(lake.spark, files, taxi.BRONZE_SCHEMA, "delivery")
    raw = lake.write(RAW, rows.withColumn(PART_COLUMN, part_of(F.col("delivery"))), versions)
    stored = lake.read(RAW, parts=raw, keep_part=True)
    checked = write_checked(lake, taxi.conform(stored, (PART_COLUMN,)), versions, rules)
    landed = sum(p.rows for p in raw)
    if sum(p.rows for p in checked) != landed:
        raise RuntimeError(f"clean and quarantined rows do not add up to {landed} raw ones")
    return lake.commit(before, [p for p in before.parts if p.source in versions], [*raw, *checked])


def load_zone(lake: Lake, zone: str, name_glob: str = "*.parquet",
              rules: Sequence[Rule] = taxi.TRIP_RULES) -> State:
    """Take in the files of a landing zone that are new or have changed since they were loaded.

    What files brought that are no longer in the zone stays."""
    known = lake.state().stamps()
    stamps = {path: f"{size} bytes of {modified}"
              for path, (size, modified) in discover_stamped(lake.spark, zone, name_glob)}
    changed = [p for p, stamp in stamps.items()
               if known.get(p.rsplit("/", 1)[-1].removesuffix(".parquet")) != stamp]
    return load_files(lake, changed, rules, stamps)


def release(lake: Lake, rules: Sequence[Rule]) -> list[Part]:
    """Judge the quarantined trips by ``rules``: move those that pass into the clean table, and
    state the reasons of the others anew.  Returns the parts that were added to the clean table.

    Both tables change in one step.  Afterwards they equal a rebuild under ``rules``, provided that
    these accept every trip that passed before."""
    before = lake.state()
    judged = [p for p in before.of(QUARANTINE) if p.rows]
    if not judged:
        return []
    stamps = {p.source: p.stamp for p in judged}
    trips = lake.read(QUARANTINE, parts=judged, keep_part=True).drop("dq_failures", "dq_status")
    parts = write_checked(lake, trips, stamps, rules)
    moved = [p for p in parts if p.table == CLEAN and p.rows]
    lake.commit(before, judged, [*moved, *(p for p in parts if p.table == QUARANTINE)])
    return moved


def publish(lake: Lake) -> None:
    """Make the tables' catalog names and the two standard analyses show the present state."""
    lake.publish()
    save_gold_views(lake.spark)
