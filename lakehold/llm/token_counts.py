"""Totals of documents and tokens by source, language and tokenizer version, kept up to date by
signed changes.

Every batch of changes is summed before it is stored, under its own name.  A batch that is stored
already is left as it is, so a job may safely commit it again after a failure.  Stored batches can be
merged, so that reading the totals stays fast; their names are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.tokens import rank_encoder
from lakehold.session import ship_package

KEYS = ["source", "lang", "version"]
_SCHEMA = "source string, lang string, version string, documents long, tokens long"


def counted(docs: DataFrame, ranks: str, version: str) -> DataFrame:
    """``docs`` as ``doc_id``, ``source``, ``lang``, ``version`` and ``tokens``: the number of
    tokens in the whole text by a rank file (0 for a null or empty text)."""
    ship_package(docs.sparkSession)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            encode = rank_encoder(ranks).encode_ordinary
            yield part.drop(columns="text").assign(
                version=version, tokens=[len(encode(t)) for t in part["text"].fillna("")])

    return docs.select("doc_id", "source", "lang", "text").mapInPandas(
        count, "doc_id long, source string, lang string, version string, tokens long")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take counted documents away."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace earlier counts of documents with new ones, whatever differs."""
    return deletes(old).unionByName(inserts(new))


class _Entry(NamedTuple):
    """A stored folder of sums; one without a batch name holds all that was committed before it."""

    number: int
    batch: str
    folder: str


class TokenTotals:
    """Running totals stored below ``path``.

    Sums are written to a new folder first.  An empty file named for the folder and its batch then
    makes them count, so a job that stops before that has changed nothing.  One job at a time may
    commit or merge."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def _hadoop_path(self, name: str):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._path}/committed/{name}")
        return path, path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _entries(self) -> list[_Entry]:
        """All that was committed, in order."""
        pattern, files = self._hadoop_path("*")
        names = [f.getPath().getName().split(".") for f in files.globStatus(pattern) or []]
        return sorted(_Entry(int(number), batch, folder) for number, batch, folder in names)

    def _store(self, entries: list[_Entry], batch: str, sums: DataFrame) -> None:
        folder = uuid.uuid4().hex
        sums.write.parquet(f"{self._path}/sums/{folder}")
        number = entries[-1].number + 1 if entries else 1
        path, files = self._hadoop_path(f"{number:012d}.{batch}.{folder}")
        files.createNewFile(path)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes: key columns and signed ``documents`` and ``tokens``.

        Returns False, and changes nothing, if a batch of this name was committed before."""
        if not batch.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"a batch name has letters, digits, - and _ only: {batch!r}")
        entries = self._entries()
        if any(e.batch == batch for e in entries):
            return False
        self._store(entries, batch, _summed(changes))
        return True

    def merge(self) -> None:
        """Sum all committed batches into one folder, which readers then use instead of them."""
        entries = self._entries()
        if len(self._unmerged(entries)) > 1:
            self._store(entries, "", self._sums(entries).coalesce(1))

    @staticmethod
    def _unmerged(entries: list[_Entry]) -> list[_Entry]:
        """The last merged folder and the batches after it."""
        start = max((k for k, e in enumerate(entries) if not e.batch), default=0)
        return entries[start:]

    def _sums(self, entries: list[_Entry]) -> DataFrame:
        folders = [f"{self._path}/sums/{e.folder}" for e in self._unmerged(entries)]
        return _summed(self._spark.read.schema(_SCHEMA).parquet(*folders) if folders
                       else self._spark.createDataFrame([], _SCHEMA))

    def totals(self) -> DataFrame:
        """One row for each source, language and tokenizer version that still has documents.

        Null sources and languages are keys like any other."""
        return self._sums(self._entries()).where("documents <> 0")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"),
                                      F.sum("tokens").cast("long").alias("tokens"))
