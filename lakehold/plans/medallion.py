"""The raw -> clean -> gold jobs over one landing zone.

* :func:`run_bronze` lists the zone, reads every trip file with its own schema, normalises the
  names, unions the files with widened types and writes the raw table.
* :func:`run_silver` reads the raw table by location, conforms and checks it, writes passing
  rows partitioned by pickup year and month and failing rows, with their reasons, to quarantine.
* :func:`save_gold_views` stores the two standard analyses as views over the clean table.
* :func:`run_medallion` runs the three in order and reports the row counts of the writes.

Each table write goes to a new version folder; catalog names are repointed only after the
writes of a job have all committed, so a failure between the clean and the quarantine write
leaves both names on the previous run's tables, and a rerun produces what a clean run would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakehold.functions.periods import derive_partitions
from lakehold.functions.rules import Rule
from lakehold.functions.schemas import flat_schema
from lakehold.operators.conform import ColumnSpec, conform_columns
from lakehold.operators.quality import failing, passing
from lakehold.plans import taxi
from lakehold.sources.landing import LandingFile, discover_stamped, read_schemas, scan_files
from lakehold.sources.tables import TableVersion, read_table, register_table, write_table

# The two standard analyses, as SQL over the clean table's catalog name.
MONTHLY_AVG_AMOUNT_SQL = """
SELECT pickup_year, pickup_month, ROUND(AVG(total_amount), 2) AS average_total_amount
FROM {silver}
GROUP BY pickup_year, pickup_month
ORDER BY pickup_year, pickup_month
"""

HOURLY_AVG_PASSENGERS_SQL = """
SELECT hour(pickup_datetime) AS pickup_hour,
       ROUND(AVG(passenger_count), 2) AS average_passenger_count
FROM {silver}
WHERE pickup_year = {year} AND pickup_month = {month}
GROUP BY hour(pickup_datetime)
ORDER BY pickup_hour
"""


@dataclass
class BronzeRun:
    table: TableVersion
    files: list[LandingFile]


@dataclass
class SilverRun:
    silver: TableVersion
    quarantine: TableVersion


def run_bronze(spark: SparkSession, zone: str, lake_root: str,
               name_glob: str = "*.parquet", table_name: str = taxi.BRONZE_TABLE,
               register: bool = True) -> BronzeRun:
    """Land every matching file of ``zone`` as a new version of the raw table.

    Fails when the zone has no matching file, or when the files' normalised column sets differ
    or collide.  The raw table takes the union's schema, replacing any earlier one.
    """
    listed = discover_stamped(spark, zone, name_glob)
    files = read_schemas(spark, [path for path, _ in listed], dict(listed))
    version = write_table(scan_files(spark, files), table_name, f"{lake_root}/bronze")
    if register:
        register_table(spark, version)
    return BronzeRun(version, files)


@dataclass(frozen=True)
class CleanSpec:
    """What the clean job does: the conformed columns, the rules, the timestamp partitions are
    taken from, and the names of the two tables.  :data:`TAXI_TRIPS` is the taxi preset."""

    columns: tuple[ColumnSpec, ...]
    rules: tuple[Rule, ...]
    partition_source: str
    partition_columns: tuple[str, str] = ("pickup_year", "pickup_month")
    clean_table: str = taxi.SILVER_TABLE
    quarantine_table: str = taxi.QUARANTINE_TABLE

    @property
    def conformed_names(self) -> list[str]:
        return [c.name for c in self.columns]


TAXI_TRIPS = CleanSpec(taxi.TRIP_COLUMNS, taxi.TRIP_RULES, "pickup_datetime")


def run_silver(spark: SparkSession, bronze_path: str, lake_root: str,
               register: bool = True, expected_rows: int | None = None,
               spec: CleanSpec = TAXI_TRIPS, rebalance: bool = True,
               keep_quarantine_when_clean: bool = False) -> SilverRun:
    """Build the clean and quarantine tables from the raw table stored at ``bronze_path``.

    The raw table is scanned once per output with only the five conformed columns read; this
    costs a second narrow scan instead of caching the whole checked table in executor memory.
    By default both writes are rebalanced so the output files have sensible sizes: rows picked
    up outside their delivery's month (late rows, stray dates) would otherwise leave a tiny
    file per task in every partition they touch, and the quarantine's few rows per task would
    leave many small files.  The rebalance costs one shuffle of the clean rows' seven columns;
    with ``rebalance=False`` both writes are narrow (no shuffle at all), which suits inputs
    already clustered by month when small files are acceptable.  Every raw row lands in exactly
    one of the two tables; with ``expected_rows`` the job fails if the written counts do not
    add up to it.

    The quarantine table is replaced on every run, by an empty one when no row fails, so raw
    rows always equal clean plus quarantined rows.  ``keep_quarantine_when_clean=True`` leaves
    the previous quarantine table registered when a run has no failing row.
    """
    conformed = conform_columns(read_table(spark, bronze_path), spec.columns)
    year_col, month_col = spec.partition_columns
    silver_df = (derive_partitions(passing(conformed, spec.rules), spec.partition_source,
                                   month_col=month_col, year_col=year_col)
                 .select(*spec.conformed_names, month_col, year_col))
    quarantine_df = failing(conformed, spec.rules).select(*spec.conformed_names, "dq_failures",
                                                          "dq_status")
    silver = write_table(silver_df, spec.clean_table, f"{lake_root}/silver",
                         partition_by=spec.partition_columns, rebalance=rebalance,
                         sort_within=(spec.partition_source,))
    quarantine = write_table(quarantine_df, spec.quarantine_table, f"{lake_root}/quarantine",
                             rebalance=rebalance)
    if expected_rows is not None and silver.rows + quarantine.rows != expected_rows:
        raise RuntimeError(
            f"clean ({silver.rows}) plus quarantined ({quarantine.rows}) rows "
            f"do not equal raw rows ({expected_rows})"
        )
    if register:
        register_table(spark, silver)
        if quarantine.rows > 0 or not keep_quarantine_when_clean:
            register_table(spark, quarantine)
    return SilverRun(silver, quarantine)


def save_gold_views(spark: SparkSession, silver_table: str = taxi.SILVER_TABLE,
                    period: tuple[int, int] = (2023, 5)) -> None:
    """Store the monthly-amount and hourly-passenger analyses as views over the clean table."""
    spark.sql(f"CREATE OR REPLACE VIEW {taxi.MONTHLY_VIEW} AS "
              + MONTHLY_AVG_AMOUNT_SQL.format(silver=silver_table))
    spark.sql(f"CREATE OR REPLACE VIEW {taxi.HOURLY_VIEW} AS "
              + HOURLY_AVG_PASSENGERS_SQL.format(silver=silver_table, year=period[0],
                                                 month=period[1]))


@dataclass
class MedallionRun:
    bronze: BronzeRun
    silver: SilverRun

    def counts(self, spark: SparkSession) -> DataFrame:
        """One row: raw, clean and quarantined rows, as counted by the writes."""
        return spark.createDataFrame(
            [(self.bronze.table.rows, self.silver.silver.rows, self.silver.quarantine.rows)],
            flat_schema("bronze_rows bigint, silver_rows bigint, quarantine_rows bigint"),
        )


def run_medallion(spark: SparkSession, zone: str, lake_root: str,
                  name_glob: str = "*.parquet") -> MedallionRun:
    """Raw, then clean and quarantine, then gold views; the first failure stops the run."""
    bronze = run_bronze(spark, zone, lake_root, name_glob)
    silver = run_silver(spark, bronze.table.path, lake_root, expected_rows=bronze.table.rows)
    save_gold_views(spark)
    return MedallionRun(bronze, silver)
