"""Training sequences of power-of-two lengths, each from a single document.

A document of n tokens is cut the way n is written in binary: first as many pieces of the full
length as fit, then one piece for every binary digit of the rest, longest first.  Every piece is a
sequence of its own, so nothing is padded and no sequence crosses documents.  Pieces of one
length form a bucket, and the sequences of a bucket are numbered in a row: a batch of equally long
sequences is a range of numbers.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.memory import release
from lakehold.llm.storage import saved
from lakehold.llm.tokens import encoder
from lakehold.llm.words import batches
from lakehold.session import ship_package


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of so many tokens, in their order; ``longest`` is a power of two."""
    full, rest = divmod(tokens, longest)
    digits = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return [longest] * full + digits


def _pieces(tokenizer: str, longest: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for part in parts:
            texts, doc_ids = part["text"].fillna("").tolist(), part["doc_id"].to_numpy()
            for some in batches(texts):
                rows = []
                coded = encoder(tokenizer).encode(texts[some])
                for doc_id, ids in zip(doc_ids[some], coded, strict=True):
                    ids, start = ids + end, 0
                    tokens = len(ids) // 4
                    for length in binary_lengths(tokens, longest):
                        crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                        rows.append((doc_id, start, length, crc, tokens, task, seen[length]))
                        seen[length] += 1
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32",
                                                  "doc_tokens", "task", "nth"])
        release()

    return cut


def decompose(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0).

    A document is the ids that the file ``tokenizer`` gives for its whole text, then ``end_id``; a
    null or empty text is ``end_id`` alone.  Rows with equal ids are documents of their own.
    Sequences are numbered from 0, the longest ones first.  ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored, and a table without rows gives none."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    ship_package(docs.sparkSession)
    pieces = saved(docs.select("doc_id", "text").mapInPandas(
        _pieces(tokenizer, longest, end_id),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, nth long"),
        "binary-pieces")
    # One row per length and task: where the task's sequences of this length begin.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    within = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy("length").agg(F.sum("n").alias("n")).select(
        "length", F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("bucket"))
    first = counts.select("length", "task", F.coalesce(F.sum("n").over(within), F.lit(0))
                          .alias("before")).join(buckets, "length")
    return pieces.join(first, ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("bucket") + F.col("before") + F.col("nth")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
