"""Streams over landing zones whose files drift in column names, order and widths.

Spark's Parquet stream source needs one schema for every file, which drifting deliveries do not
have.  The first stream therefore follows the *file listing* of the zone (Spark's ``binaryFile``
source with only the path selected, so it reads no contents), and each micro-batch scans its new
files like the batch job does.  What it stores has one fixed schema, so every further stream reads
that table with Spark's own Parquet source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakehold.functions.schemas import flat_schema
from lakehold.sources.landing import discover_stamped, read_schemas, typed_rows
from lakehold.streaming.sinks import BATCH_COLUMN

# Files older than this (relative to the newest one seen) would be ignored by the file source;
# set far beyond any landing history so no delivery is ever skipped.
MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = flat_schema(
    "path string, modificationTime timestamp, length bigint, content binary")


def landing_file_stream(spark: SparkSession, zone: str, name_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``path`` for every new matching file of ``zone``, and every new file in its
    matching folders.

    Files are taken whatever their modification time (a delivery copied with an old timestamp
    is not skipped as too old); the checkpoint remembers which files were taken.
    """
    reader = (spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{zone.rstrip('/')}/{name_glob}").select("path")


def landed_rows(files: DataFrame, schema: T.StructType, zone: str,
                name_glob: str = "*.parquet") -> DataFrame:
    """Rows of one micro-batch's ``files`` (a ``path`` column), in the stored table's ``schema``.

    Only the paths of the new files come to the driver.  Files whose normalised columns are not
    those of ``schema`` are an error, and so is an empty file anywhere in the zone.
    """
    spark = files.sparkSession
    stamps = dict(discover_stamped(spark, zone, name_glob))
    paths = sorted(r.path for r in files.collect())
    if not paths:
        return spark.createDataFrame([], schema)
    return typed_rows(spark, read_schemas(spark, paths, stamps), schema)


def stored_row_stream(spark: SparkSession, table: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows that :func:`lakehold.streaming.sinks.append_batch` stores in ``table``.

    Spark's Parquet source reads only the columns that the query uses, in as many tasks as the
    files have splits.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    reader = spark.readStream.schema(full).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table).drop(BATCH_COLUMN)
