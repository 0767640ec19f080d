"""Analyses of the fetch job's attempt log: run success, per-file outcome, error statistics.

Log lines may be duplicated and their outcome may be padded or upper-cased; every analysis
compares outcomes trimmed and lower-cased and counts a duplicated line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUCCESS = ("fetched", "skipped")


def outcome(col: str = "outcome") -> Column:
    """The outcome trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def file_status(log: DataFrame) -> DataFrame:
    """``run_id, file_name, ok``: whether a run obtained a file (fetched or already present)."""
    return (log.groupBy("run_id", "file_name")
            .agg(F.max(outcome().isin(*SUCCESS)).alias("ok")))


def gate(file_status_df: DataFrame) -> DataFrame:
    """``run_id, requested, succeeded, failed, raises`` from per-file statuses.

    A run fails (``raises``) only when it requested files and obtained none of them; a partial
    success does not fail.
    """
    return (file_status_df.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("requested"), F.count_if("ok").alias("succeeded"))
            .withColumn("failed", F.col("requested") - F.col("succeeded"))
            .withColumn("raises", (F.col("requested") > 0) & (F.col("succeeded") == 0)))


def landing_gate(log: DataFrame) -> DataFrame:
    """Per-run success decision from the attempt log.  Two aggregations: per file (duplicates
    and retries collapse), then per run; both aggregate partially before their shuffle."""
    return gate(file_status(log))


def file_outcomes(log: DataFrame) -> DataFrame:
    """Final outcome of every file of every run: attempts, bytes copied and last error."""
    o = outcome()
    failed = o == "failed"
    return (log.groupBy("run_id", "file_name")
            .agg(F.max((o == "skipped").cast("int")).alias("any_skipped"),
                 F.max((o == "fetched").cast("int")).alias("any_fetched"),
                 F.max("attempt").alias("attempts"),
                 F.max(F.when(o == "fetched", F.col("bytes_written"))).alias("bytes_written"),
                 F.max_by(F.when(failed, F.col("error")), F.when(failed, F.col("attempt")))
                 .alias("last_error"))
            .select("run_id", "file_name",
                    F.when(F.col("any_skipped") == 1, "skipped")
                    .when(F.col("any_fetched") == 1, "fetched")
                    .otherwise("failed").alias("final_outcome"),
                    "attempts", "bytes_written", "last_error"))


def error_stats(log: DataFrame) -> DataFrame:
    """Failed attempts per response status (null is its own group), with the files affected and
    how many of those were fetched later in the same run.

    Duplicated lines share an ``attempt_id`` and count once.  The per-file recovery flag comes
    from a join with the run's fetched files on ``(run_id, file_name)``.
    """
    o = outcome()
    lines = log.select("attempt_id", "run_id", "file_name", "http_status", o.alias("o"))
    failed = lines.where(F.col("o") == "failed").dropDuplicates(["attempt_id"])
    fetched = (lines.where(F.col("o") == "fetched").select("run_id", "file_name").distinct()
               .withColumn("recovered", F.lit(1)))
    per_file = (failed.groupBy("http_status", "run_id", "file_name")
                .agg(F.count(F.lit(1)).alias("n"))
                .join(fetched, ["run_id", "file_name"], "left"))
    return (per_file.groupBy("http_status")
            .agg(F.sum("n").alias("failed_attempts"),
                 F.count(F.lit(1)).alias("files_affected"),
                 F.count("recovered").alias("files_recovered")))


def run_durations(log: DataFrame) -> DataFrame:
    """Per run: first start, last finish, wall seconds, files fetched, bytes copied and the
    copy rate in bytes per second of wall time.  Duplicated lines count once."""
    lines = log.dropDuplicates(["attempt_id"])
    fetched = outcome() == "fetched"
    per_run = lines.groupBy("run_id").agg(
        F.min("started_at").alias("first_started_at"),
        F.max("finished_at").alias("last_finished_at"),
        F.count_distinct(F.when(fetched, F.col("file_name"))).alias("files_fetched"),
        F.sum(F.when(fetched, F.col("bytes_written"))).alias("bytes_fetched"))
    seconds = (F.timestamp_diff("MICROSECOND", "first_started_at", "last_finished_at")
               / F.lit(1_000_000.0))
    return (per_run.withColumn("wall_seconds", seconds)
            .withColumn("bytes_per_second",
                        F.try_divide(F.col("bytes_fetched"), F.col("wall_seconds"))))


def landed_audit(log: DataFrame, objects: DataFrame) -> DataFrame:
    """What became of every destination that the log says was fetched: ``destination``, ``run_id`` and
    ``bytes_written`` of its latest fetch, ``size_bytes`` of the object there, and a ``finding``.

    The finding is ``missing`` (no such object), ``empty``, ``unverified`` (the log has no size),
    ``complete`` or ``wrong_size``.  Of an object that is listed more than once, the newest line counts."""
    fetches = log.where(outcome() == "fetched").groupBy("destination").agg(
        F.max(F.struct("started_at", "attempt_id", "run_id", "bytes_written")).alias("latest"))
    landed = objects.where(~F.col("is_dir")).groupBy(F.col("path").alias("destination")).agg(
        F.max(F.struct("modified_at", "size_bytes")).alias("object"))
    written, size = F.col("latest.bytes_written"), F.col("object.size_bytes")
    finding = (F.when(F.col("object").isNull(), "missing").when(size == 0, "empty")
               .when(written.isNull(), "unverified").when(size == written, "complete")
               .otherwise("wrong_size"))
    return fetches.join(landed, "destination", "left").select(
        "destination", "latest.run_id", written.alias("bytes_written"), size.alias("size_bytes"),
        finding.alias("finding"))
