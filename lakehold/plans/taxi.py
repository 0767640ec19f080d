"""The taxi-trip preset: column mapping, the six rules, table names and schemas.

Monthly yellow-taxi trip files land in a zone; the raw (bronze) table is their union, the clean
(silver) table holds the trips that pass every rule, partitioned by pickup year and month, and
the quarantine table holds the others with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.periods import derive_partitions
from lakehold.functions.rules import max_duration, not_negative, not_null, ordered, positive
from lakehold.functions.schemas import flat_schema
from lakehold.operators.conform import ColumnSpec, conform_columns
from lakehold.operators.quality import check, passing
from lakehold.sources.landing import read_landing

# File names of one monthly trip delivery in a zone.
TRIP_FILE_GLOB = "tripdata_*.parquet"

BRONZE_TABLE = "taxi_bronze"
SILVER_TABLE = "taxi_silver"
QUARANTINE_TABLE = "taxi_quarantine"
MONTHLY_VIEW = "gold_monthly_avg_amount"
HOURLY_VIEW = "gold_hourly_avg_passengers"

# Raw column -> conformed column, with the conformed type (timestamps keep the file's type).
TRIP_COLUMNS = (
    ColumnSpec("vendor_id", "vendorid", "int"),
    ColumnSpec("pickup_datetime", "tpep_pickup_datetime"),
    ColumnSpec("dropoff_datetime", "tpep_dropoff_datetime"),
    ColumnSpec("passenger_count", "passenger_count", "int"),
    ColumnSpec("total_amount", "total_amount", "double"),
)

# The rules in output order, with their reason codes.
MAX_TRIP_SECONDS = 24 * 3600


def trip_rules(amount: str = "total_amount", passengers: str = "passenger_count",
               pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> tuple:
    """The six trip rules over the given column names."""
    return (
        positive("invalid_total_amount", amount),
        positive("invalid_passenger_count", passengers),
        not_null("null_pickup_datetime", pickup),
        not_null("null_dropoff_datetime", dropoff),
        ordered("invalid_trip_duration", pickup, dropoff),
        max_duration("trip_duration_too_long", pickup, dropoff, MAX_TRIP_SECONDS),
    )


TRIP_RULES = trip_rules()

# The same, but a trip may have carried nobody (a parcel, say).
EMPTY_TRIP_RULES = tuple(not_negative(r.code, "passenger_count") if r.code == "invalid_passenger_count"
                         else r for r in TRIP_RULES)

PARTITION_COLUMNS = ("pickup_year", "pickup_month")

# The raw table as the five monthly trip deliveries widen to.
BRONZE_SCHEMA = flat_schema(
    "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string, "
    "pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "airport_fee double"
)

CONFORMED_COLUMNS = [c.name for c in TRIP_COLUMNS]
SILVER_COLUMNS = CONFORMED_COLUMNS + ["pickup_month", "pickup_year"]
QUARANTINE_COLUMNS = CONFORMED_COLUMNS + ["dq_failures", "dq_status"]


def raw_trips(spark: SparkSession, zone: str, source_column: str | None = None) -> DataFrame:
    """All trip files of a zone as one raw table (names normalised, types widened)."""
    return read_landing(spark, zone, TRIP_FILE_GLOB, source_column)


def conform(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw trips -> the five typed columns the checks and analyses use (plus ``keep``)."""
    return conform_columns(raw, TRIP_COLUMNS, keep)


def checked(conformed: DataFrame) -> DataFrame:
    """Conformed trips with ``dq_failures`` and ``dq_status``."""
    return check(conformed, TRIP_RULES)


def clean(conformed: DataFrame) -> DataFrame:
    """Passing trips with their pickup month and year, in the clean table's column order."""
    return derive_partitions(passing(conformed, TRIP_RULES), "pickup_datetime")


def passing_raw(raw: DataFrame) -> DataFrame:
    """Raw rows (all columns kept) whose conformed values pass every rule.

    The rules are evaluated on conformed copies of the five columns under hidden names, which
    are dropped again, so analyses can use raw columns such as zones and distance of clean trips.
    """
    hidden = {spec.name: f"__dq_{spec.name}" for spec in TRIP_COLUMNS}
    staged = raw.withColumns({
        hidden[spec.name]: (F.col(f"`{spec.source}`").try_cast(spec.dtype) if spec.dtype
                            else F.col(f"`{spec.source}`"))
        for spec in TRIP_COLUMNS
    })
    rules = trip_rules(hidden["total_amount"], hidden["passenger_count"],
                       hidden["pickup_datetime"], hidden["dropoff_datetime"])
    return passing(staged, rules).drop(*hidden.values())
