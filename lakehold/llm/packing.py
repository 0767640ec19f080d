"""Packing of tokenised documents into sequences of a fixed length, by best fit in bulk.

Documents of equal length can stand in for each other, and so can sequences with equally large
gaps.  Both sides are therefore sorted by size into runs, and there are never more runs than a
sequence has places, whatever the number of documents.  Each step takes the longest run of
documents that are not placed, sweeps to its successor among the gaps (the smallest one that is
large enough), settles which document gets which gap by their ranks, and updates the gaps, until
nothing is left.  Spark tokenises the documents, sorts them by length into ranges, ranks them by the
ranges' offsets and looks up each one's place; only the runs' sizes pass through the driver.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.memory import release
from lakehold.llm.storage import saved
from lakehold.llm.tokens import encoder
from lakehold.llm.words import batches
from lakehold.session import ship_package

_RANKS = 1 << 44
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[n]`` documents of each length n in sequences of ``capacity`` tokens.

    Returns (length, rank, sequence, offset) rows: of the documents of this length, those from
    this rank up to the next row's go to this sequence and the ones after it, at this offset."""
    gaps: list[tuple[int, int, int]] = []  # (size of the gap, first sequence, sequences), sorted
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, (length,))
            if at == len(gaps):
                new = -(-left // (capacity // length))
                gaps.append((capacity, opened, new))
                opened += new
            size, first, n = gaps.pop(at)
            taken = min(n, left)
            rows.append((length, rank, first, capacity - size))
            if size > length:
                bisect.insort(gaps, (size - length, first, taken))
            if taken < n:
                bisect.insort(gaps, (size, first + taken, n - taken))
            rank, left = rank + taken, left - taken
    return rows


def _pieces(path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts, doc_ids = part["text"].fillna("").tolist(), part["doc_id"].to_numpy()
            for some in batches(texts):
                rows = []
                coded = encoder(path).encode(texts[some])
                for doc_id, ids in zip(doc_ids[some], coded, strict=True):
                    ids += end
                    stops = range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)
                    begin = 0
                    for piece, stop in enumerate(stops):
                        length = stop - begin
                        rows.append((doc_id, piece, begin, length,
                                     zlib.crc32(ids[4 * begin:4 * stop])))
                        begin = stop
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        release()

    return cut


def _numbered(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces with their range and their number among the equally long ones in it."""
    seen: dict[int, int] = {}
    for part in parts:
        lengths = part["length"]
        yield part.assign(range=TaskContext.get().partitionId(),
                          nth=lengths.groupby(lengths).cumcount() + lengths.map(seen).fillna(0).astype("int64"))
        for length, n in lengths.value_counts().items():
            seen[length] = seen.get(length, 0) + n


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each document's tokens go: one row per piece, with ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place in the sequence).

    A document is the ids that the file ``tokenizer`` gives for its whole text, then ``end_id``;
    a null text is an empty one.  Only documents longer than ``capacity`` are cut, so that all
    their pieces but the first are full.  Sequences have no gaps between pieces.  ``docs`` needs
    ``doc_id`` (unique) and ``text``; other columns are ignored."""
    ship_package(docs.sparkSession)
    pieces = saved(docs.select("doc_id", "text").mapInPandas(
        _pieces(tokenizer, capacity, end_id), _PIECE), "pieces")
    # Ids divide a frequent length among ranges.  A range holds few lengths, and so their table is small.
    pieces = saved(pieces.repartitionByRange("length", "doc_id", "piece").mapInPandas(
        _numbered, f"{_PIECE}, range int, nth long"), "ranked-pieces")
    ranges = pieces.groupBy("length", "range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = saved(ranges.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "ranges")
    counts = {r.length: r.n for r in ranges.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(fit(counts, capacity)), np.int64).reshape(-1, 4)
    keys = plan[:, 0] * _RANKS + plan[:, 1]

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rank = part["nth"] + part["before"]
            at = np.searchsorted(keys, part["length"] * _RANKS + rank, side="right") - 1
            yield part.drop(columns=["nth", "before"]).assign(
                sequence_id=plan[at, 2] + rank - plan[at, 1], offset=plan[at, 3])

    return pieces.join(ranges.drop("n"), ["length", "range"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "nth", "before").mapInPandas(
        place, f"{_PIECE}, sequence_id long, offset long")
