"""Several stored tables that change together, with the delivery that each row came with.

A :class:`Lake` keeps every table as *parts*: folders of Parquet files that never change once they
are written.  A record says which parts make up the tables.  A change writes its new parts first
and then one line of the record, so all tables switch at once: a job that stops at any moment
before that line has changed nothing, and running it again gives what a clean run would.

Because a part belongs to one source (a delivered file, a batch of a stream), what a source
brought can be replaced or taken back without reading anything else, and earlier states stay
readable.  One job at a time may change a lake.  Old parts are kept; removing them is left to the
operator.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.sources.tables import point_name, read_stored, write_table

#: Column that tells which part a row belongs to: :func:`part_of` its source.
PART_COLUMN = "part"
_RECORD_SCHEMA = ("number long, parts array<struct<table: string, source: string, path: string, "
                  "rows: long, stamp: string>>, progress map<string, long>")
_MERGED = "merged "  # begins the sources of merged parts


@dataclass(frozen=True)
class LakeTable:
    """A table of a lake: its columns in order, its partition columns, the order of rows within
    files, and the catalog name that shows it (if any)."""

    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    sort_within: tuple[str, ...] = ()
    catalog_name: str | None = None


@dataclass(frozen=True)
class Part:
    """Rows of one table that came with one source; ``path`` is relative to the lake's root.
    ``stamp`` tells versions of the source apart."""

    table: str
    source: str
    path: str
    rows: int
    stamp: str | None = None


@dataclass(frozen=True)
class State:
    """What the tables consist of after one change.  ``progress`` holds the last batch of each
    stream whose rows are in."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    progress: Mapping[str, int] = field(default_factory=dict)

    def of(self, table: str) -> list[Part]:
        return [p for p in self.parts if p.table == table]

    def rows(self, table: str) -> int:
        return sum(p.rows for p in self.of(table))

    def stamps(self) -> dict[str, str | None]:
        """The version of each source that is in."""
        return {p.source: p.stamp for p in self.parts}


def part_of(source: Column) -> Column:
    """The part that rows of a source belong to.  Sources are free text; their checksum is a good
    folder name on every file system."""
    return F.md5(source)


def _folder(source: str) -> str:
    return hashlib.md5(source.encode()).hexdigest()


class Lake:
    """Tables below ``root`` that change together (see the module)."""

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[LakeTable]):
        self.spark, self.root = spark, root.rstrip("/")
        self.tables = {t.name: t for t in tables}

    # -- the record ------------------------------------------------------------------------

    def state(self, number: int | None = None) -> State:
        """The present state, or an earlier one.  A lake that holds nothing yet is in state 0."""
        lines = read_stored(self.spark, f"{self.root}/record", T.StructType.fromDDL(_RECORD_SCHEMA))
        wanted = lines.agg(F.max("number")).first()[0] if number is None else number
        if not wanted:
            return State()
        line = lines.where(F.col("number") == wanted).first()
        if line is None:
            raise ValueError(f"{self.root} has no state {number}")
        return State(line.number, tuple(Part(**p.asDict()) for p in line.parts), dict(line.progress))

    def commit(self, before: State, removed: Iterable[Part], added: Iterable[Part],
               progress: Mapping[str, int] | None = None) -> State:
        """Make ``before`` without ``removed`` and with ``added`` the present state of all tables."""
        gone = set(removed)
        after = State(before.number + 1, (*(p for p in before.parts if p not in gone), *added),
                      {**before.progress, **(progress or {})})
        # One row in one file: it is there as a whole or not at all.
        self.spark.createDataFrame(
            [(after.number, [asdict(p) for p in after.parts], dict(after.progress))], _RECORD_SCHEMA
        ).coalesce(1).write.mode("append").parquet(f"{self.root}/record")
        return after

    def restore(self, number: int) -> State:
        """Bring all tables back to an earlier state, as a new one.

        Nothing but the record is read and written.  Streams go on where they are: batches that
        the earlier state lacks are not taken in again."""
        now, then = self.state(), self.state(number)
        if set(now.parts) == set(then.parts):
            return now
        return self.commit(now, set(now.parts) - set(then.parts),
                           [p for p in then.parts if p not in set(now.parts)])

    # -- rows ------------------------------------------------------------------------------

    def read(self, name: str, state: State | None = None, parts: Sequence[Part] | None = None,
             keep_part: bool = False) -> DataFrame:
        """The rows of a table in ``state`` (the present one by default), or of some of its parts;
        with ``keep_part``, also the column ``part``."""
        table = self.tables[name]
        full = T.StructType([*table.schema.fields, T.StructField(PART_COLUMN, T.StringType())])
        columns = [*table.schema.names, *([PART_COLUMN] if keep_part else [])]
        found = (state or self.state()).of(name) if parts is None else parts
        paths = [f"{self.root}/{p.path}" for p in found if p.rows]
        if not paths:
            return self.spark.createDataFrame([], full).select(*columns)
        return (self.spark.read.schema(full).option("basePath", f"{self.root}/{name}")
                .parquet(*paths).select(*columns))

    def write(self, name: str, rows: DataFrame, stamps: Mapping[str, str | None],
              rebalance: bool = True) -> list[Part]:
        """Write rows of a table as new parts, one for each source in ``stamps``.

        The column ``part`` of ``rows`` tells each row's source (:func:`part_of`).  The new parts
        belong to no state until they are committed.  Without ``rebalance``, each task writes the rows
        it has."""
        table = self.tables[name]
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields]
        version = write_table(rows.select(*cols, PART_COLUMN), name, f"{self.root}/{name}",
                              (PART_COLUMN, *table.partition_by), rebalance=rebalance,
                              sort_within=table.sort_within)
        counts = {r.part: r["count"] for r in
                  version.read(self.spark).groupBy(PART_COLUMN).count().collect()}
        folders = {_folder(s): s for s in stamps}
        if strange := counts.keys() - folders.keys():
            raise ValueError(f"{len(strange)} sources of rows of {name} are not announced")
        path = version.path.removeprefix(f"{self.root}/")
        return [Part(name, source, f"{path}/{PART_COLUMN}={folder}", counts.get(folder, 0),
                     stamps[source]) for folder, source in folders.items()]

    def files(self, name: str, state: State | None = None, parts: Sequence[Part] | None = None
              ) -> DataFrame:
        """The files that a reader of a table opens: the partition columns, ``path``, ``bytes`` and ``rows``."""
        keys = self.tables[name].partition_by
        found = self.read(name, state, parts)
        if not any(p.rows for p in ((state or self.state()).of(name) if parts is None else parts)):
            return found.select(*keys, F.lit("").alias("path"), F.lit(0).cast("long").alias("bytes"),
                                F.lit(0).cast("long").alias("rows"))
        return found.select(*keys, F.col("_metadata.file_path").alias("path"),
                            F.col("_metadata.file_size").alias("bytes")).groupBy(
            *keys, "path", "bytes").agg(F.count("*").alias("rows"))

    def compact(self, name: str, final: Callable[[str], bool], file_bytes: int = 128 << 20) -> State:
        """Merge the small files of a table, partition by partition, without changing its rows.

        Takes the parts of the sources that ``final`` accepts: those that will not be delivered again, as
        merged rows no longer tell their source.  Of each partition that these parts touch, the rows
        end in one file, or in one for every ``file_bytes`` begun; other partitions stay as they are.  If every
        partition is in few enough files, nothing is written.

        Readers see the old files or the new ones.  A job that stops on the way has changed nothing."""
        before, keys = self.state(), self.tables[name].partition_by
        loose = [p for p in before.of(name) if p.rows and final(p.source)]
        merged = {p.source: p for p in before.of(name) if p.source.startswith(_MERGED)}
        if not loose:
            return before
        source = F.concat(F.lit(_MERGED), F.to_json(F.struct(F.lit(name).alias("table"), *keys)))

        def sizes(parts: Sequence[Part]) -> DataFrame:
            return self.files(name, parts=parts).groupBy(*keys).agg(
                F.count("*").alias("now"), F.ceil(F.sum("bytes") / file_bytes).alias("files")
            ).withColumn("source", source)

        touched = {r.source for r in sizes(loose).collect()}
        parts = [*loose, *(p for s, p in merged.items() if s in touched)]
        plan = sizes(parts).collect()
        if all(r.now <= r.files for r in plan):
            return before
        wanted = self.spark.createDataFrame(
            [(*(r[k] for k in keys), r.source, r.files) for r in plan],
            T.StructType([*(self.tables[name].schema[k] for k in keys), T.StructField("source", T.StringType()),
                          T.StructField("files", T.LongType())]))
        rows = self.read(name, parts=parts)
        same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(wanted[k]) for k in keys], F.lit(True))
        # A task may get several shares of a partition and puts them into one file.
        spread = rows.join(F.broadcast(wanted), same).select(
            *[rows[c] for c in rows.columns], part_of(F.col("source")).alias(PART_COLUMN),
            F.floor(F.rand(0) * F.col("files")).alias("share")).repartition(PART_COLUMN, "share")
        new = self.write(name, spread, {r.source: None for r in plan}, rebalance=False)
        if sum(p.rows for p in new) != sum(p.rows for p in parts):
            raise RuntimeError(f"merged files of {name} do not hold the rows of the old ones")
        empty = [p for p in before.of(name) if not p.rows and final(p.source)]
        return self.commit(before, [*parts, *empty], new)

    # -- catalog ---------------------------------------------------------------------------

    def publish(self, state: State | None = None) -> None:
        """Make the catalog names show ``state`` (the present one by default).

        Each name switches in one step and always shows one whole state; readers that need several
        tables of the same state read them with :meth:`read`."""
        state = state or self.state()
        for table in self.tables.values():
            if table.catalog_name:
                point_name(self.spark, table.catalog_name, self._query(table, state))

    def _query(self, table: LakeTable, state: State) -> str:
        parts = [p for p in state.of(table.name) if p.rows]
        cols = [f"CAST({{}} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.schema.fields]
        if not parts:
            return "SELECT " + ", ".join(c.format("NULL") for c in cols) + " WHERE false"
        # All parts ever written, as partitions; the name shows those of the state.
        files = f"{table.catalog_name}_parts_{_folder(self.root)[:8]}"
        levels = ("version", PART_COLUMN, *table.partition_by)
        types = [f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields]
        location = f"{self.root}/{table.name}".replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({', '.join(types)}, version string, "
                       f"part string) USING parquet PARTITIONED BY ({', '.join(levels)}) "
                       f"LOCATION '{location}'")
        self.spark.catalog.recoverPartitions(files)
        versions: dict[str, list[str]] = {}
        for p in parts:
            version, part = (level.split("=", 1)[1] for level in p.path.split("/")[-2:])
            versions.setdefault(version, []).append(f"'{part}'")
        shown = " OR ".join(f"(version = '{v}' AND part IN ({', '.join(found)}))"
                            for v, found in versions.items())
        return "SELECT " + ", ".join(f"`{c}`" for c in table.schema.names) + f" FROM {files} WHERE {shown}"
