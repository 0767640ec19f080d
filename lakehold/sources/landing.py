"""Read a landing zone of Parquet files whose column names, order and widths drift.

The zone is listed with Spark's ``binaryFile`` source (only ``path`` and ``length`` are selected,
so file contents are never read).  Each file's schema comes from its Parquet footer.  Files with
identical schemas are scanned together, each group's columns are renamed once, and the groups are
combined with ``unionByName``, which widens types (int with bigint gives bigint, bigint with double
gives double).  The result is one lazy plan with one vectorised scan per distinct schema, so a
zone of thousands of same-shaped monthly files is still a handful of scans.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.functions.names import duplicate_names, normalize_name

# Footers of up to this many files are read on the driver by a pool of JVM-side readers
# (pool size below); larger zones have their footers read by Spark tasks.
DRIVER_FOOTER_LIMIT = 64
_FOOTER_THREADS = 16


@dataclass(frozen=True)
class LandingFile:
    path: str
    name: str
    schema: T.StructType

    @property
    def table_name(self) -> str:
        """The file name without its ``.parquet`` extension."""
        return self.name[: -len(".parquet")] if self.name.endswith(".parquet") else self.name


class LandingSchemaError(ValueError):
    """The files of a zone cannot be combined into one table."""


def list_files(spark: SparkSession, zone: str, name_glob: str = "*.parquet") -> DataFrame:
    """Deliveries of ``zone`` whose name matches ``name_glob``: ``path``, ``size_bytes`` and
    ``modified_at``.

    A delivery is a file, or a folder named ``*.parquet`` with the files that one job wrote; a
    folder has their total size and latest time.  A zone that does not exist lists as empty.
    Hidden files (``_*``, ``.*``) are never listed.
    """
    return _data_files(spark, zone, name_glob).groupBy("path").agg(
        F.sum("size_bytes").alias("size_bytes"), F.max("modified_at").alias("modified_at"))


def _data_files(spark: SparkSession, zone: str, name_glob: str) -> DataFrame:
    """``file``, ``size_bytes`` and ``modified_at`` of every data file of the zone's deliveries, with
    the delivery's ``path``."""
    local = _local_path(zone)
    if local is not None and not os.path.isdir(local):
        return spark.createDataFrame([], _DATA_FILES)
    files = _listing(spark, zone, pathGlobFilter=name_glob).withColumn("path", F.col("file"))
    parts = _listing(spark, f"{zone.rstrip('/')}/{name_glob}/[!_.]*") \
        .where(F.col("file").rlike(r"/[^/_.][^/]*\.parquet/[^/]+$")) \
        .withColumn("path", F.regexp_extract("file", "^(.*)/", 1))
    return files.unionByName(parts)


def most_files(spark: SparkSession, folder: str, name_glob: str) -> int:
    """How many files the largest of the matching folders has; 1 if there are no such folders."""
    files = _listing(spark, f"{folder.rstrip('/')}/{name_glob}/[!_.]*")
    return files.groupBy(F.regexp_extract("file", "^(.*)/", 1)).count() \
        .agg(F.max("count")).first()[0] or 1


_DATA_FILES = "file string, size_bytes bigint, modified_at timestamp, path string"


def _listing(spark: SparkSession, path: str, **options: str) -> DataFrame:
    try:
        return spark.read.format("binaryFile").options(**options).load(path).select(
            F.col("path").alias("file"), F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], _DATA_FILES).drop("path")
        raise


def _local_path(path: str) -> str | None:
    """The file-system path of a local location, or None for other schemes."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return None if "://" in path else path


def discover_files(spark: SparkSession, zone: str, name_glob: str = "*.parquet") -> list[str]:
    """Paths of the Parquet files of ``zone``, sorted; raises when there are none."""
    return [path for path, _ in discover_stamped(spark, zone, name_glob)]


def discover_stamped(spark: SparkSession, zone: str,
                     name_glob: str = "*.parquet") -> list[tuple[str, tuple]]:
    """``(path, (size, modification time))`` of the deliveries of ``zone``, sorted by path; raises
    when there are none."""
    listing = _data_files(spark, zone, name_glob)
    rows = listing.collect()
    # The listing's rows leave out files without a single byte; its input files do not.
    filled = {_last_steps(r.file) for r in rows}
    empty = {_last_steps(unquote(f)) for f in listing.inputFiles()} - filled \
        - {unquote(name) for name in filled}
    if empty:
        raise ValueError(f"empty files in landing zone {zone}: {', '.join(sorted(empty))}")
    if not rows:
        raise ValueError(f"no file matching {name_glob!r} in landing zone {zone}")
    stamps: dict[str, tuple] = {}
    for r in rows:
        size, modified = stamps.get(r.path, (0, r.modified_at))
        stamps[r.path] = size + r.size_bytes, max(modified, r.modified_at)
    return sorted(stamps.items())


def _last_steps(path: str) -> str:
    """A file's name with its folder's, which tell it from all others of a zone."""
    return "/".join(path.rsplit("/", 2)[1:])


# Schemas already read in this process, by path, size and modification time: a file that is
# rewritten gets a new entry.  Bounded; the oldest entries go first.
_SCHEMA_CACHE: dict[tuple, T.StructType] = {}
_SCHEMA_CACHE_SIZE = 100_000


def read_schemas(spark: SparkSession, paths: Sequence[str],
                 stamps: dict[str, tuple] | None = None) -> list[LandingFile]:
    """Each file's schema from its footer, in the order of ``paths``.

    A few files are read on the driver, concurrently.  For a large zone, Spark tasks read the
    footers and return a fingerprint of each file's columns; files with the same fingerprint
    share one schema, which the driver then reads from a single representative file.  With
    ``stamps`` (size and modification time per path, as listed), schemas read before for the
    same file version are reused.
    """
    if stamps:
        known = {p: _SCHEMA_CACHE.get((p, stamps[p])) for p in paths if p in stamps}
        missing = [p for p in paths if known.get(p) is None]
        fresh = {f.path: f for f in read_schemas(spark, missing)} if missing else {}
        for f in fresh.values():
            if f.path in stamps:
                if len(_SCHEMA_CACHE) >= _SCHEMA_CACHE_SIZE:
                    _SCHEMA_CACHE.pop(next(iter(_SCHEMA_CACHE)))
                _SCHEMA_CACHE[(f.path, stamps[f.path])] = f.schema
        return [fresh[p] if p in fresh else LandingFile(p, os.path.basename(p), known[p])
                for p in paths]
    if len(paths) > DRIVER_FOOTER_LIMIT:
        return _read_schemas_distributed(spark, paths)

    def one(path: str) -> LandingFile:
        return LandingFile(path, os.path.basename(path), spark.read.parquet(path).schema)

    with ThreadPoolExecutor(max_workers=min(_FOOTER_THREADS, max(1, len(paths)))) as pool:
        return list(pool.map(one, paths))


def _read_schemas_distributed(spark: SparkSession, paths: Sequence[str]) -> list[LandingFile]:
    from lakehold.session import ship_package

    ship_package(spark)

    def fingerprints(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        from lakehold.sources.files import open_first_file

        for batch in batches:
            out = []
            for path in batch.column("path").to_pylist():
                with open_first_file(path) as handle:
                    schema = pq.ParquetFile(handle).schema_arrow
                out.append(";".join(f"{f.name}:{f.type}" for f in schema))
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array(out, pa.string())], names=["path", "fingerprint"])

    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    parts = max(1, min(len(paths) // 16, spark.sparkContext.defaultParallelism * 4))
    found = {r.path: r.fingerprint for r in listing.repartition(parts)
             .mapInArrow(fingerprints, "path string, fingerprint string").collect()}
    schemas: dict[str, T.StructType] = {}
    for path in paths:
        key = found[path]
        if key not in schemas:
            schemas[key] = spark.read.parquet(path).schema
    return [LandingFile(p, os.path.basename(p), schemas[found[p]]) for p in paths]


def schema_problems(files: Sequence[LandingFile]) -> list[tuple[str, str, str]]:
    """``(table_name, column_name, problem)`` for every file that differs from the first one.

    Names are compared after normalising.  ``problem`` is ``missing`` (expected, absent),
    ``extra`` (present, not expected) or ``collision`` (two source columns normalise to it).
    """
    if not files:
        return []
    expected = [normalize_name(f.name) for f in files[0].schema.fields]
    expected_set = set(expected)
    out: list[tuple[str, str, str]] = []
    for f in files:
        names = [normalize_name(x.name) for x in f.schema.fields]
        have = set(names)
        out += [(f.table_name, c, "missing") for c in expected if c not in have]
        out += [(f.table_name, c, "extra") for c in dict.fromkeys(names) if c not in expected_set]
        out += [(f.table_name, c, "collision") for c in duplicate_names(f.schema.names)]
    return out


def _group_by_schema(files: Sequence[LandingFile]) -> list[list[LandingFile]]:
    groups: dict[str, list[LandingFile]] = {}
    for f in files:
        groups.setdefault(f.schema.json(), []).append(f)
    return sorted(groups.values(), key=lambda g: g[0].path)


def scan_files(spark: SparkSession, files: Sequence[LandingFile],
               source_column: str | None = None) -> DataFrame:
    """One DataFrame over all ``files``: names normalised, types widened, duplicates kept.

    Raises :class:`LandingSchemaError` when the normalised column sets differ or collide.
    With ``source_column``, the file name (without extension) is appended as that column.
    """
    if not files:
        raise ValueError("no landing files to read")
    problems = schema_problems(files)
    if problems:
        detail = "; ".join(f"{t}.{c}: {p}" for t, c, p in problems[:20])
        raise LandingSchemaError(f"landing files do not share one column set: {detail}")
    def scan(group: list[LandingFile]) -> DataFrame:
        # The footer schema is already known: passing it skips a second footer read.
        df = spark.read.schema(group[0].schema).parquet(*[f.path for f in group])
        names = [normalize_name(c) for c in df.columns]
        cols = [F.col(f"`{src}`").alias(dst) for src, dst in zip(df.columns, names)]
        if source_column:
            cols.append(_delivery_name().alias(source_column))
        return df.select(*cols)

    groups = _group_by_schema(files)
    with ThreadPoolExecutor(max_workers=min(_FOOTER_THREADS, len(groups))) as pool:
        scans = list(pool.map(scan, groups))
    first = [normalize_name(c) for c in files[0].schema.names]
    if source_column:
        first.append(source_column)
    combined = reduce(lambda a, b: a.unionByName(b), scans)
    return combined.select(*first)


def _delivery_name() -> Column:
    """The name, without ``.parquet``, of the file or of the folder of files that a row is read from."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"([^/]+?)(?:\.parquet/[^/]*|\.parquet|)$", 1)


def typed_rows(spark: SparkSession, files: Sequence[LandingFile], schema: T.StructType,
               source_column: str | None = None) -> DataFrame:
    """:func:`scan_files` with the columns and types of ``schema``, whatever widths the files have.

    Raises :class:`LandingSchemaError` when their normalised columns are not those of ``schema``."""
    rows = scan_files(spark, files, source_column)
    found = [c for c in rows.columns if c != source_column]
    if sorted(found) != sorted(schema.names):
        raise LandingSchemaError(f"columns {found} of {files[0].path} do not match {schema.names}")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                       *([source_column] if source_column else []))


def read_landing(spark: SparkSession, zone: str, name_glob: str = "*.parquet",
                 source_column: str | None = None) -> DataFrame:
    """List ``zone`` and read all its matching files as one raw table (see :func:`scan_files`)."""
    listed = discover_stamped(spark, zone, name_glob)
    stamps = dict(listed)
    return scan_files(spark, read_schemas(spark, [p for p, _ in listed], stamps), source_column)


# Spark SQL names of the Parquet column types a landing file may carry.
_ARROW_TO_SPARK = {"int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint",
                   "float": "float", "double": "double", "bool": "boolean",
                   "string": "string", "large_string": "string", "date32[day]": "date"}


def column_listing(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """``table_name, position, source_name, source_type`` for every column of every file in
    ``paths`` (a ``path`` column), read from the footers by Spark tasks."""
    from lakehold.session import ship_package

    ship_package(spark)
    arrow_names = dict(_ARROW_TO_SPARK)

    def columns(batches):
        import os as _os

        import pyarrow as pa
        import pyarrow.parquet as pq

        from lakehold.sources.files import open_first_file

        for batch in batches:
            tables, positions, names, types = [], [], [], []
            for path in batch.column("path").to_pylist():
                with open_first_file(path) as handle:
                    schema = pq.ParquetFile(handle).schema_arrow
                base = _os.path.basename(path)
                table = base[: -len(".parquet")] if base.endswith(".parquet") else base
                for pos, field in enumerate(schema, start=1):
                    kind = str(field.type)
                    if kind.startswith("timestamp"):
                        kind = "timestamp" if field.type.tz else "timestamp_ntz"
                    if kind.startswith("decimal"):
                        kind = f"decimal({field.type.precision},{field.type.scale})"
                    tables.append(table)
                    positions.append(pos)
                    names.append(field.name)
                    types.append(arrow_names.get(kind, kind))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tables, pa.string()), pa.array(positions, pa.int32()),
                 pa.array(names, pa.string()), pa.array(types, pa.string())],
                names=["table_name", "position", "source_name", "source_type"])

    parts = spark.sparkContext.defaultParallelism
    return paths.select("path").repartition(parts).mapInArrow(
        columns, "table_name string, position int, source_name string, source_type string")


def _union_type(spark: SparkSession, types: Sequence[str]) -> str | None:
    """The type that a union of columns of these types has; None if Spark cannot combine them."""
    if len(types) == 1:
        return types[0]
    try:
        union = spark.sql(" UNION ALL ".join(f"SELECT CAST(NULL AS {t}) AS c" for t in types))
    except AnalysisException:
        return None
    return union.schema["c"].dataType.simpleString()


def schema_report_frame(columns: DataFrame) -> DataFrame:
    """A :func:`column_listing` with each column's normalised name and the type that this name has
    in the union of all files (null if the files' types cannot be combined).

    Only the distinct names with their types come to the driver."""
    spark = columns.sparkSession
    named = columns.withColumn(
        "column_name", F.lower(F.regexp_replace("source_name", " ", "_")))
    kinds = named.groupBy("column_name").agg(F.sort_array(F.collect_set("source_type"))).collect()
    widest = spark.createDataFrame([(name, _union_type(spark, types)) for name, types in kinds],
                                   "column_name string, bronze_type string")
    return (named.join(widest, "column_name")
            .select("table_name", "position", "source_name", "source_type", "column_name",
                    "bronze_type"))


def schema_problems_frame(columns: DataFrame, expected: Sequence[str]) -> DataFrame:
    """:func:`schema_problems` computed in Spark from a :func:`column_listing`, against the
    ``expected`` normalised names: ``table_name, column_name, problem``."""
    named = columns.select("table_name",
                           F.lower(F.regexp_replace("source_name", " ", "_")).alias("column_name"))
    present = named.distinct()
    wanted = F.array(*[F.lit(c) for c in expected])
    missing = (named.select("table_name").distinct()
               .select("table_name", F.explode(wanted).alias("column_name"))
               .join(present, ["table_name", "column_name"], "left_anti")
               .withColumn("problem", F.lit("missing")))
    extra = (present.where(~F.col("column_name").isin(*expected))
             .withColumn("problem", F.lit("extra")))
    collision = (named.groupBy("table_name", "column_name").count()
                 .where(F.col("count") > 1).drop("count")
                 .withColumn("problem", F.lit("collision")))
    return missing.unionByName(extra).unionByName(collision)
