"""Stored tables: versioned Parquet writes, catalog registration and write-time row counts.

A table lives under a root folder.  Every write goes to a new version folder below it and the
catalog name is repointed only after the write has committed, so a failed run never leaves a
half-written table behind its name and readers of the previous version keep working.  This is
not a transaction across several tables; :class:`TableVersion` objects let a job write all its
tables first and repoint them together at the end, and :mod:`lakehold.sources.lake` keeps tables
that must change together.  Old versions are kept; retention is left to
the operator of the lake.

Row counts are taken with :class:`pyspark.sql.Observation` during the write itself, so reporting
them never rescans the stored files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class TableVersion:
    """One committed write of a table: where it is, its schema and how many rows it holds."""

    name: str
    path: str
    schema: T.StructType
    partition_by: list[str] = field(default_factory=list)
    rows: int = 0
    fmt: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of this version, read by path with the stored schema (works when empty)."""
        return spark.read.format(self.fmt).schema(self.schema).load(self.path)


def version_path(root: str) -> str:
    """A new, unique version folder below a table root."""
    return f"{root.rstrip('/')}/version={uuid.uuid4().hex[:16]}"


def write_table(df: DataFrame, name: str, root: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet", rebalance: bool = False,
                sort_within: Sequence[str] = ()) -> TableVersion:
    """Write ``df`` as a new version of table ``name`` below ``root`` and count its rows.

    With ``rebalance``, rows are redistributed before the write with Spark's rebalance hint
    (on the partition columns, if any): adaptive execution then sizes the output files,
    splitting a large partition over several tasks and merging small ones, so neither one
    month ends up in one task nor every task leaves a tiny file in every partition it touched.
    Without it the write is narrow and produces one file per input task and partition.

    ``sort_within`` orders each task's rows (after the partition columns) before writing, a
    local sort without a shuffle: files and their row groups then cover narrow ranges of those
    columns, so range filters on them skip row groups by their min/max statistics.
    """
    path = version_path(root)
    observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    if sort_within:
        df = df.sortWithinPartitions(*partition_by, *sort_within)
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    rows = int(observation.get["rows"])
    schema = _stored_schema(df.schema, partition_by)
    return TableVersion(name, path, schema, list(partition_by), rows, fmt)


def _stored_schema(schema: T.StructType, partition_by: Sequence[str]) -> T.StructType:
    # Reading a partitioned folder returns data columns first, then partition columns in order.
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    return T.StructType(data + parts)


def point_name(spark: SparkSession, name: str, query: str) -> None:
    """Make catalog name ``name`` show the rows of ``query``.

    The name switches in one step: readers find what it showed before or what it shows now.  Only a
    plain table that had the name is dropped first (its files are kept if it was external)."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def register_table(spark: SparkSession, version: TableVersion) -> None:
    """Make catalog name ``version.name`` show ``version``'s rows.

    The files are an external table with a name of their own, with its partitions recovered from
    the folder layout; ``version.name`` is a view that moves on to it in one step.  Entries of earlier
    versions are then dropped, their files kept.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in version.schema.fields)
    location = version.path.replace("'", "\\'")
    parts = ""
    if version.partition_by:
        parts = " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in version.partition_by) + ")"
    entries = f"{version.name}_version_"
    entry = entries + version.path.rsplit("=", 1)[-1]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {entry} ({cols}) USING {version.fmt}{parts} "
              f"LOCATION '{location}'")
    if version.partition_by:
        spark.catalog.recoverPartitions(entry)
    point_name(spark, version.name, f"SELECT * FROM {entry}")
    for old in spark.catalog.listTables(pattern=f"{entries}*"):
        if old.name != entry.lower():
            spark.sql(f"DROP TABLE IF EXISTS {old.name}")


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows stored below ``path``; none before anything has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None) -> DataFrame:
    """Read a stored table by its location."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
