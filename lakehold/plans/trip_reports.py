"""Entry points over a landing zone of monthly trip files: one function per report.

Every function takes ``(spark, zone)`` -- the folder holding the monthly trip files -- and
returns a DataFrame.  Jobs that store tables (raw, clean, quarantine, the whole refresh) write
below a fresh folder of the session's shared checkpoint folder and return what they stored,
read back by location.  The analyses build the clean table's rows lazily from the landing
files with exactly the clean job's logic, so one plan runs from the Parquet scan to the
aggregate; pointed at a stored clean table, the same operators prune its partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.periods import derive_partitions, duration_seconds
from lakehold.functions.rules import any_violation
from lakehold.operators import aggregates as agg
from lakehold.operators import approx
from lakehold.operators.quality import failing, violation_counts, violation_counts_by
from lakehold.plans import taxi
from lakehold.plans.medallion import run_bronze, run_medallion, run_silver
from lakehold.session import new_run_dir
from lakehold.sources import landing

# The period the monthly deliveries cover, and the month the hourly analyses look at.
LOADED_PERIOD = ((2023, 1), (2023, 5))
ANALYSIS_MONTH = (2023, 5)


def _raw(spark: SparkSession, zone: str, source_column: str | None = None) -> DataFrame:
    return taxi.raw_trips(spark, zone, source_column)


def _conformed(spark: SparkSession, zone: str) -> DataFrame:
    return taxi.conform(_raw(spark, zone))


def _for_each_file(spark: SparkSession, zone: str, counts: DataFrame) -> DataFrame:
    """``counts`` by ``table_name``, with zeros for landing files that have no rows."""
    listed = landing.list_files(spark, zone, taxi.TRIP_FILE_GLOB).select(
        F.regexp_extract("path", r"([^/]+)\.parquet$", 1).alias("table_name"))
    return listed.join(counts, "table_name", "left").na.fill(0)


def _silver(spark: SparkSession, zone: str) -> DataFrame:
    return taxi.clean(_conformed(spark, zone)).select(*taxi.SILVER_COLUMNS)


def _with_pickup_period(df: DataFrame) -> DataFrame:
    return derive_partitions(df, "pickup_datetime")


# --- raw, conformed and checked rows -------------------------------------------------------

def conformed_trips(spark: SparkSession, zone: str) -> DataFrame:
    """All trip rows projected onto the five typed columns."""
    return _conformed(spark, zone)


def checked_trips(spark: SparkSession, zone: str) -> DataFrame:
    """Every conformed trip with its violated rules (in rule order) and PASS/FAIL status."""
    return taxi.checked(_conformed(spark, zone))


def bronze_ingest(spark: SparkSession, zone: str) -> DataFrame:
    """Run the raw-table job on the zone and return the stored raw table."""
    run = run_bronze(spark, zone, new_run_dir(spark, "bronze"), taxi.TRIP_FILE_GLOB)
    return run.table.read(spark)


def silver_ingest(spark: SparkSession, zone: str) -> DataFrame:
    """Run the raw and clean jobs and return the stored clean table."""
    root = new_run_dir(spark, "silver")
    bronze = run_bronze(spark, zone, root, taxi.TRIP_FILE_GLOB)
    silver = run_silver(spark, bronze.table.path, root, expected_rows=bronze.table.rows)
    return silver.silver.read(spark).select(*taxi.SILVER_COLUMNS)


def quarantine_table(spark: SparkSession, zone: str) -> DataFrame:
    """Run the raw and clean jobs and return the stored quarantine table."""
    root = new_run_dir(spark, "quarantine")
    bronze = run_bronze(spark, zone, root, taxi.TRIP_FILE_GLOB)
    silver = run_silver(spark, bronze.table.path, root, expected_rows=bronze.table.rows)
    return silver.quarantine.read(spark).select(*taxi.QUARANTINE_COLUMNS)


def medallion_refresh(spark: SparkSession, zone: str) -> DataFrame:
    """Raw, clean-and-quarantine and gold steps in order; one row of written row counts."""
    return run_medallion(spark, zone, new_run_dir(spark, "medallion"),
                         taxi.TRIP_FILE_GLOB).counts(spark)


# --- clean-table analyses ------------------------------------------------------------------

def gold_monthly_avg_amount(spark: SparkSession, zone: str) -> DataFrame:
    """Mean amount per trip in each pickup month of the clean table."""
    return agg.monthly_avg(_silver(spark, zone))


def gold_hourly_avg_passengers(spark: SparkSession, zone: str) -> DataFrame:
    """Mean passengers per pickup hour in the analysis month."""
    year, month = ANALYSIS_MONTH
    return agg.hourly_avg(agg.filter_period(_silver(spark, zone), year, month))


def trips_in_period(spark: SparkSession, zone: str) -> DataFrame:
    """Clean trips of the analysis month, selected by partition columns."""
    year, month = ANALYSIS_MONTH
    return agg.filter_period(_silver(spark, zone), year, month)


# Dollars above which an amount counts as an outlier in the monthly totals.
OUTLIER_AMOUNT = 1000.0


def silver_partition_counts(spark: SparkSession, zone: str) -> DataFrame:
    """Rows in each year-and-month partition of the clean table."""
    return agg.partition_counts(_silver(spark, zone))


def silver_monthly_totals(spark: SparkSession, zone: str) -> DataFrame:
    """Trips and money per month of the clean table, with amounts above $1000 counted apart."""
    amount = F.col("total_amount")
    outlier = amount > OUTLIER_AMOUNT
    return _silver(spark, zone).groupBy("pickup_year", "pickup_month").agg(
        F.count("*").alias("trips"), F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("average_total_amount"),
        F.count_if(outlier).alias("outlier_trips"),
        F.coalesce(F.sum(F.when(outlier, amount)), F.lit(0.0)).alias("outlier_amount"),
        F.avg(F.when(amount <= OUTLIER_AMOUNT, amount)).alias("average_without_outliers"))


def silver_stray_partitions(spark: SparkSession, zone: str) -> DataFrame:
    """Clean-table partitions outside the loaded period."""
    first, last = LOADED_PERIOD
    return agg.stray_partitions(_silver(spark, zone), first, last)


def hourly_avg_passengers_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """Trips and mean passengers per pickup hour for every month of the clean table."""
    return agg.hourly_avg_by_month(_silver(spark, zone))


def silver_null_counts_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """Per clean month, rows whose passenger count, amount or vendor is null."""
    return agg.null_counts(_silver(spark, zone),
                           ["passenger_count", "total_amount", "vendor_id"])


# --- data-quality reports ------------------------------------------------------------------

def rule_violation_counts(spark: SparkSession, zone: str) -> DataFrame:
    """Rows violating each rule; all six rules, zeros included."""
    return violation_counts(_conformed(spark, zone), taxi.TRIP_RULES)


def rule_violation_counts_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """Violations of each rule per pickup month (null month for a null pickup)."""
    return violation_counts_by(_with_pickup_period(_conformed(spark, zone)), taxi.TRIP_RULES,
                               ["pickup_year", "pickup_month"])


def quarantine_count(spark: SparkSession, zone: str) -> DataFrame:
    """Number of failing rows."""
    return _conformed(spark, zone).agg(
        F.count_if(any_violation(taxi.TRIP_RULES)).alias("quarantine_rows"))


def quarantine_reason_combinations(spark: SparkSession, zone: str) -> DataFrame:
    """How often each combination of failure reasons occurs in quarantine."""
    failed = failing(_conformed(spark, zone), taxi.TRIP_RULES)
    return (failed.groupBy(F.col("dq_failures").alias("reasons"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("reasons", F.size(F.split("reasons", ",")).alias("reason_count"), "rows"))


def dq_pass_rate_by_file(spark: SparkSession, zone: str) -> DataFrame:
    """Per landing file: rows, passing and failing rows, and the pass rate (null without rows)."""
    raw = _raw(spark, zone, source_column="table_name")
    conformed = taxi.conform(raw, keep=("table_name",))
    bad = any_violation(taxi.TRIP_RULES)
    counts = conformed.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~bad).alias("passed"), F.count_if(bad).alias("failed"))
    return _for_each_file(spark, zone, counts).withColumn(
        "pass_rate", F.try_divide("passed", "total_rows"))


def out_of_period_rows(spark: SparkSession, zone: str) -> DataFrame:
    """Per landing file, rows picked up before, in, or after the file's own month, or never."""
    raw = _raw(spark, zone, source_column="table_name")
    ym = F.regexp_extract("table_name", r"(\d{4})_(\d{2})$", 0)
    start = F.make_timestamp_ntz(F.substring(ym, 1, 4).cast("int"),
                                 F.substring(ym, 6, 2).cast("int"), F.lit(1), F.lit(0), F.lit(0),
                                 F.lit(0))
    end = F.timestamp_add("MONTH", F.lit(1), start)
    t = F.col("tpep_pickup_datetime")
    counts = (raw.select("table_name", t.alias("t"), start.alias("s"), end.alias("e"))
              .groupBy("table_name")
              .agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if((F.col("t") >= F.col("s")) & (F.col("t") < F.col("e")))
                   .alias("in_month"),
                   F.count_if(F.col("t") < F.col("s")).alias("before_month"),
                   F.count_if(F.col("t") >= F.col("e")).alias("after_month"),
                   F.count_if(F.col("t").isNull()).alias("null_pickup")))
    return _for_each_file(spark, zone, counts)


def bronze_silver_reconciliation(spark: SparkSession, zone: str) -> DataFrame:
    """Per pickup month: raw rows, clean rows, quarantined rows and whether they balance."""
    conformed = _with_pickup_period(_conformed(spark, zone))
    bad = any_violation(taxi.TRIP_RULES)
    return (conformed.groupBy("pickup_year", "pickup_month")
            .agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if(~bad).alias("silver_rows"),
                 F.count_if(bad).alias("quarantine_rows"))
            .withColumn("balanced",
                        F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantine_rows")))


# --- landing-file reports ------------------------------------------------------------------

def bronze_file_counts(spark: SparkSession, zone: str) -> DataFrame:
    """Rows each landing file contributes to the raw table.

    Only Parquet footers are consulted: the count needs no column data.
    """
    return _for_each_file(spark, zone, _raw(spark, zone, source_column="table_name")
                          .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")))


def landing_schema_report(spark: SparkSession, zone: str) -> DataFrame:
    """Each landing file's columns as delivered and as they land in the raw table; Spark tasks
    read them from the footers."""
    landing.discover_files(spark, zone, taxi.TRIP_FILE_GLOB)
    listing = landing.list_files(spark, zone, taxi.TRIP_FILE_GLOB)
    return landing.schema_report_frame(landing.column_listing(spark, listing))


def schema_conflict_check(spark: SparkSession, zone: str) -> DataFrame:
    """Column names missing, extra or colliding in any landing file; no rows when all agree.

    The expected names are the first file's.  Spark tasks read the names from the footers, so
    names that differ only in case are reported like any other collision.
    """
    listed = landing.discover_stamped(spark, zone, taxi.TRIP_FILE_GLOB)
    first = landing.column_listing(
        spark, spark.createDataFrame([(listed[0][0],)], "path string")).collect()
    expected = list(dict.fromkeys(landing.normalize_name(r.source_name) for r in first))
    listing = landing.list_files(spark, zone, taxi.TRIP_FILE_GLOB)
    return landing.schema_problems_frame(landing.column_listing(spark, listing), expected)


# --- approximate and sampled analyses ------------------------------------------------------

# Share of passing trips a pickup zone must hold to be reported as a top zone.
TOP_ZONE_SHARE = 0.01
# Fraction and seed of the sample behind the sampled monthly mean; amounts above the cap are
# rare enough to take every one of them.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
SAMPLE_CERTAIN_ABOVE = 1000.0


def _passing_raw(spark: SparkSession, zone: str) -> DataFrame:
    return taxi.passing_raw(_raw(spark, zone))


def approx_amount_percentiles_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per clean month."""
    return approx.quantiles_by(_silver(spark, zone), ["pickup_year", "pickup_month"],
                               "total_amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"],
                               count_alias="amounts")


def approx_distinct_zone_pairs_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """Passing trips and approximate distinct pickup/drop-off zone pairs per pickup month."""
    rows = _with_pickup_period(
        _passing_raw(spark, zone).withColumnRenamed("tpep_pickup_datetime", "pickup_datetime"))
    return approx.distinct_count_by(rows, ["pickup_year", "pickup_month"],
                                    ["pulocationid", "dolocationid"], "trips", "zone_pairs")


def approx_duration_median_by_hour(spark: SparkSession, zone: str) -> DataFrame:
    """Approximate median trip duration per pickup hour of the analysis month."""
    trips = trips_in_period(spark, zone).select(
        F.hour("pickup_datetime").alias("pickup_hour"),
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("duration_s"))
    return approx.quantiles_by(trips, ["pickup_hour"], "duration_s", [0.5],
                               ["median_duration_s"], count_alias="trips")


def approx_top_pickup_zones(spark: SparkSession, zone: str) -> DataFrame:
    """Pickup zones holding at least one percent of passing trips, with their counts."""
    return approx.heavy_hitters(_passing_raw(spark, zone), "pulocationid", TOP_ZONE_SHARE)


def sampled_monthly_avg_amount(spark: SparkSession, zone: str) -> DataFrame:
    """Monthly mean amount per trip estimated from a 10% sample of the clean table, with every
    amount above the cap taken (and weighted as such)."""
    return approx.sampled_mean_by(_silver(spark, zone), ["pickup_year", "pickup_month"],
                                  "total_amount", SAMPLE_FRACTION, SAMPLE_SEED,
                                  certain_above=SAMPLE_CERTAIN_ABOVE)


# --- further reports -----------------------------------------------------------------------

def quarantine_reasons_by_file(spark: SparkSession, zone: str) -> DataFrame:
    """Per landing file and rule: rows violating it, to tell a bad delivery from a bad rule."""
    raw = _raw(spark, zone, source_column="table_name")
    counts = violation_counts_by(taxi.conform(raw, keep=("table_name",)), taxi.TRIP_RULES,
                                 ["table_name"])
    order = {r.code: i for i, r in enumerate(taxi.TRIP_RULES, start=1)}
    rule_order = F.create_map(*[x for code, i in order.items() for x in (F.lit(code), F.lit(i))])
    return counts.select("table_name", "reason", rule_order[F.col("reason")].alias("rule_order"),
                         "violations")


def zone_pair_trip_stats(spark: SparkSession, zone: str) -> DataFrame:
    """Per pickup and drop-off zone pair of passing trips: trips, approximate median duration
    and distance, and mean amount."""
    trips = _passing_raw(spark, zone).where(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
    return (trips.groupBy("pulocationid", "dolocationid")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx(duration_seconds("tpep_pickup_datetime",
                                                      "tpep_dropoff_datetime"),
                                     0.5, approx.QUANTILE_ACCURACY).alias("median_duration_s"),
                 F.percentile_approx("trip_distance", 0.5, approx.QUANTILE_ACCURACY)
                 .alias("median_distance"),
                 agg.rounded_mean("total_amount").alias("average_total_amount")))
