"""The extract job: copy one source's monthly files for a year and month range into a zone.

Steps: build the manifest of requested files, drop those already in the zone (reported as
``skipped``), copy the rest inside Spark tasks with retries, write the outcome table once, and
decide success: the job fails only when files were requested and none was obtained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.schemas import flat_schema
from lakehold.operators.fetch import fetch_files
from lakehold.operators.landing import landing_manifest
from lakehold.plans import taxi
from lakehold.plans.medallion import run_medallion
from lakehold.sources.landing import list_files
from lakehold.sources.tables import write_table


class ExtractFailed(RuntimeError):
    """Files were requested and none of them was obtained."""


def pending_files(spark: SparkSession, manifest: DataFrame, zone: str) -> DataFrame:
    """Manifest rows whose destination file is not in ``zone`` yet."""
    present = list_files(spark, zone, "*").select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"))
    return manifest.join(present, "file_name", "left_anti")


def extract_to_gold(spark: SparkSession, base_url: str, file_pattern: str, year: int, first_month: int,
                    last_month: int, lake_root: str, **options) -> DataFrame:
    """The whole path in one job: fetch monthly trip files into the landing zone below ``lake_root``,
    then build the raw, clean and quarantine tables and the gold views from what has landed.

    Files that have landed before are not fetched again, and the first stage that fails ends the
    job.  ``options`` go to :func:`run_extract`.  Returns ``output`` and ``rows`` for the landing zone
    (its files), the three tables and the two analyses."""
    zone = f"{lake_root.rstrip('/')}/landing"
    run_extract(spark, base_url, file_pattern, year, first_month, last_month, zone, lake_root, **options)
    run = run_medallion(spark, zone, lake_root)
    rows = [("landing", len(run.bronze.files)), ("bronze", run.bronze.table.rows),
            ("silver", run.silver.silver.rows), ("quarantine", run.silver.quarantine.rows),
            ("monthly_avg_amount", spark.table(taxi.MONTHLY_VIEW).count()),
            ("hourly_avg_passengers", spark.table(taxi.HOURLY_VIEW).count())]
    return spark.createDataFrame(rows, flat_schema("output string, rows bigint"))


def run_extract(spark: SparkSession, base_url: str, file_pattern: str, year: int,
                first_month: int, last_month: int, zone: str, work_root: str,
                retries: int = 3, delay: float = 5.0, timeout: float = 60.0,
                parallelism: int = 64, opener=None, **fields: str) -> DataFrame:
    """Copy the requested files into ``zone``; return one outcome row per requested file.

    The outcome table is written below ``work_root`` so the copies run exactly once, then read
    back.  Raises :class:`ExtractFailed` when nothing was obtained out of a non-empty request.
    """
    manifest = landing_manifest(spark, file_pattern, year, first_month, last_month, base_url,
                                zone, **fields)
    present = list_files(spark, zone, "*").select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"))
    skipped = (manifest.join(present, "file_name", "left_semi")
               .select("file_name", "destination", F.lit("skipped").alias("outcome"),
                       F.lit(0).alias("attempts"), F.lit(None).cast("bigint").alias("bytes_written"),
                       F.lit(None).cast("string").alias("error")))
    copied = fetch_files(manifest.join(present, "file_name", "left_anti"), retries, delay,
                         timeout, parallelism, opener)
    outcomes = write_table(skipped.unionByName(copied), "fetch_outcomes", f"{work_root}/outcomes")
    result = outcomes.read(spark)
    summary = result.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("outcome").isin("fetched", "skipped")).alias("succeeded"),
    ).first()
    if summary["requested"] > 0 and summary["succeeded"] == 0:
        raise ExtractFailed(
            f"none of the {summary['requested']} requested files could be obtained")
    return result
