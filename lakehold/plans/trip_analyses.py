"""Analyses of raw and passing trips beyond the clean table's columns.

Every function takes ``(spark, zone)``, the folder with the monthly trip files, like those of
:mod:`lakehold.plans.trip_reports`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators.intervals import open_by_hour, stock_needed
from lakehold.operators.profile import number_drift, profile_columns
from lakehold.plans import taxi
from lakehold.sources.landing import list_files

#: What a trip's total is made of.
CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "airport_fee")
_MONTH = (F.year, "pickup_year"), (F.month, "pickup_month")


def _passing_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """Raw rows of passing trips with their pickup year and month."""
    return taxi.passing_raw(taxi.raw_trips(spark, zone)).withColumns(
        {name: part("tpep_pickup_datetime") for part, name in _MONTH})


def trips_under_way_by_hour(spark: SparkSession, zone: str) -> DataFrame:
    """How many passing trips are under way at once in each hour: the peak and the mean."""
    trips = taxi.clean(taxi.conform(taxi.raw_trips(spark, zone)))
    return open_by_hour(trips, "pickup_datetime", "dropoff_datetime").select(
        "hour_start", F.col("peak").alias("peak_trips"), F.col("mean").alias("mean_trips"))


def raw_column_profile(spark: SparkSession, zone: str) -> DataFrame:
    """What every column of the raw trips holds, as ground for new data-quality rules."""
    return profile_columns(taxi.raw_trips(spark, zone))


def borough_monthly_report(spark: SparkSession, zone: str) -> DataFrame:
    """Passing trips that start and end in each borough, per pickup month, and the amounts charged.

    Zones that are null, not listed or without a borough make a group of their own.  Trips are
    counted by their pair of zones first, so only those counts meet the list of zones."""
    pairs = _passing_by_month(spark, zone).groupBy(
        "pickup_year", "pickup_month", "pulocationid", "dolocationid").agg(
        F.count("*").alias("trips"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("amount"))
    zones = spark.read.parquet(f"{zone}/taxi_zones.parquet")
    for side, place in (("start", "pulocationid"), ("end", "dolocationid")):
        pairs = pairs.join(zones.select(F.col("zone_id").alias(place), F.col("borough").alias(side)),
                           place, "left")
    none = F.lit(0).cast("bigint")
    within = F.when(F.col("start").eqNullSafe(F.col("end")), F.col("trips")).otherwise(none)
    ends = pairs.select("pickup_year", "pickup_month", F.inline(F.array(
        F.struct(F.col("start").alias("borough"), F.col("trips").alias("started"), none.alias("ended"),
                 within.alias("within"), "amount"),
        F.struct(F.col("end").alias("borough"), none.alias("started"), F.col("trips").alias("ended"),
                 none.alias("within"), F.lit(0.0).alias("amount")))))
    return ends.groupBy("pickup_year", "pickup_month", "borough").agg(
        F.sum("started").alias("trips_started"), F.sum("ended").alias("trips_ended"),
        F.sum("within").alias("trips_within"), F.sum("amount").alias("total_amount"))


def _cents(name: str) -> Column:
    """An amount in whole cents; 0 if it is null or no number."""
    return F.coalesce(F.round(name, 2).try_cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))


def revenue_breakdown_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """What each month's revenue consists of, charge by charge, and what no charge explains."""
    trips = _passing_by_month(spark, zone).select(
        "pickup_year", "pickup_month", _cents("total_amount").alias("total"),
        *[_cents(c).alias(c) for c in CHARGES])
    explained = sum((F.col(c) for c in CHARGES[1:]), F.col(CHARGES[0]))
    trips = trips.withColumn("unexplained", F.col("total") - explained)
    return trips.groupBy("pickup_year", "pickup_month").agg(F.array(*[
        F.struct(F.lit(c).alias("charge"), F.sum(c).cast("decimal(20,2)").alias("amount"),
                 F.count_if(F.col(c) != 0).alias("trips")) for c in (*CHARGES, "unexplained")
    ]).alias("charges")).select("pickup_year", "pickup_month", F.inline("charges"))


def taxis_needed_by_zone(spark: SparkSession, zone: str) -> DataFrame:
    """How many taxis must stand in each zone at midnight so that every passenger of the day finds one."""
    ends = taxi.passing_raw(taxi.raw_trips(spark, zone)).select(F.inline(F.array(*[
        F.struct(F.col(place).alias("place"), F.col(f"tpep_{end}_datetime").alias("at"),
                 F.lit(int(end == "pickup")).alias("taken"), F.lit(int(end == "dropoff")).alias("brought"))
        for place, end in (("pulocationid", "pickup"), ("dolocationid", "dropoff"))])))
    return stock_needed(ends).select(
        F.col("place").alias("zone"), "day", F.col("taken").alias("pickups"),
        F.col("brought").alias("dropoffs"), F.col("needed").alias("taxis_needed"),
        (F.col("needed") + F.col("brought") - F.col("taken")).alias("taxis_left"))


def repeated_trips_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """How far trips that were delivered more than once inflate each month's count, revenue and mean.

    Rows that are equal in all columns are one trip.  The trips are compared as a whole, so no checksum
    can take two for one."""
    raw = taxi.raw_trips(spark, zone)
    trips = taxi.passing_raw(raw).groupBy(*raw.columns).agg(F.count("*").alias("times"))
    amount, times = F.col("total_amount"), F.col("times")
    return trips.groupBy(*[part("tpep_pickup_datetime").alias(name) for part, name in _MONTH]).agg(
        F.sum("times").alias("rows"), F.count("*").alias("trips"),
        F.coalesce(F.sum(F.when(times > 1, amount * (times - 1))), F.lit(0.0)).alias("repeated_amount"),
        F.try_divide(F.sum(amount * times), F.sum(F.when(amount.isNotNull(), times)))
        .alias("average_as_delivered"), F.avg(amount).alias("average_once"))


def delivery_drift_by_column(spark: SparkSession, zone: str) -> DataFrame:
    """Which number columns of each monthly file are distributed differently from the month before."""
    files = list_files(spark, zone, taxi.TRIP_FILE_GLOB).select(
        F.regexp_extract("path", r"([^/]+)\.parquet$", 1).alias("table_name"))
    return number_drift(taxi.raw_trips(spark, zone, "table_name"), files, "table_name")
