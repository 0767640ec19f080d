"""Near-duplicate documents by MinHash signatures made from hashed darts.

A document is the set of its distinct five-word shingles, however often it repeats them.  Every
shingle owns an endless row of darts with random arrival times, the same in every document.  Each
dart falls on one of the signature's coordinates, and a coordinate keeps its earliest dart.  Two
documents agree on a coordinate with a probability equal to their Jaccard similarity, the measure
that candidates are then checked by.  Time is taken in steps until all coordinates are filled, so a
long document throws about as many darts as a short one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.filters import IdFilter
from lakehold.llm.memory import release
from lakehold.llm.storage import saved
from lakehold.llm.words import batches, mix, shingles, text_shingles, word_hashes
from lakehold.session import ship_package

BANDS, ROWS = 24, 5
_FIRST_STEP = 1 / 64
#: How often texts are compared with one drawn text of each bucket, before those still apart are
#: compared exactly.
_TURNS = 1
_UNIT = np.uint64(0xD6E8FEB86659FD93)


@cache
def _dart_counts(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities of 0, 1, 2, ... darts in a step of length ``mean``."""
    most = int(mean + 12 * math.sqrt(mean) + 12)
    n = np.arange(most + 1)
    logs = n * math.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(n[1:]))])
    return np.cumsum(np.exp(logs))


def signatures(texts: Sequence[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` values for each text's shingle hashes; zeros for a text without any."""
    found = np.zeros((len(texts), size), np.uint64)
    sets = [np.unique(t) for t in texts]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate([*sets, np.zeros(0, np.uint64)])
    flat, open_ = found.reshape(-1), np.ones(found.size, bool)
    begin, length, step = 0.0, _FIRST_STEP, 0
    while len(element):
        seed = mix(element + _UNIT * np.array([step + 1], np.uint64))
        counts = np.searchsorted(_dart_counts(length), seed * 2.0**-64, side="right")
        hit = np.flatnonzero(counts)
        each = counts[hit]
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        dart = mix(np.repeat(seed[hit], each) ^ (nth.astype(np.uint64) + np.uint64(1)) * _UNIT)
        slot = np.repeat(owner[hit], each) * size + (dart >> np.uint64(33)).astype(np.int64) % size
        free = open_[slot]
        slot, dart = slot[free], dart[free]
        late_first = np.argsort(~(dart & np.uint64(0xFFFFFFFF)), kind="stable")
        flat[slot[late_first]] = mix(dart[late_first]) | np.uint64(1)
        open_[slot] = False
        unfinished = open_.reshape(found.shape).any(1)[owner]
        owner, element = owner[unfinished], element[unfinished]
        begin += length
        length, step = begin, step + 1
    return found


def _signed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        texts = part["text"].fillna("").tolist()
        for piece in batches(texts):
            values, first = shingles(*word_hashes(texts[piece]), 5)
            sets = np.split(values, first[1:-1])
            found = signatures(sets, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
            keys = np.zeros((len(sets), BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys + found[:, :, row])
            keys = (keys + np.arange(BANDS, dtype=np.uint64) * _UNIT).view(np.int64)
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy()[piece],
                "content": [None if t is None else hashlib.blake2b(t.encode(), digest_size=16)
                            .digest() for t in part["text"].iloc[piece].astype(object)
                            .where(part["text"].iloc[piece].notna(), None)],
                "bands": [list(k) if len(s) else [] for k, s in zip(keys, sets, strict=True)],
            })
    release()


def _mixed_ids(part: pd.DataFrame) -> np.ndarray:
    return mix(part["doc_id"].to_numpy(np.int64).view(np.uint64))


def _id_filter(ids: DataFrame) -> IdFilter:
    """A filter of document ids, so that only the texts that are needed leave their tasks."""

    def spread(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"number": _mixed_ids(part).view(np.int64)})

    return IdFilter.of(saved(ids.mapInPandas(spread, "number long"), "filter"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of document ids whose distinct five-word shingles have at least the given
    Jaccard similarity, counted exactly."""
    wanted = _id_filter(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    def sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part = part[wanted.has(_mixed_ids(part))]
            found = text_shingles(part["text"].fillna("").tolist())
            yield pd.DataFrame({"id": part["doc_id"], "words": [
                np.unique(s.astype(np.uint32)).tobytes() for s in found]})

    def close(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keep = []
            for x, y in zip(part["words_a"], part["words_b"], strict=True):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield part.loc[keep, ["a", "b"]]

    held = saved(docs.select("doc_id", "text").mapInPandas(sets, "id long, words binary"), "shingles")
    first = held.select(F.col("id").alias("a"), F.col("words").alias("words_a"))
    second = held.select(F.col("id").alias("b"), F.col("words").alias("words_b"))
    return pairs.join(first, "a").join(second, "b").mapInPandas(close, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b): every id with an edge, and the smallest
    id of its component.

    Each pass ties a node and its smaller neighbours to the smallest of them, then moves every
    node up to the smallest neighbour of the one it is tied to.  It ends when each node is tied to
    one other and nothing moves."""
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "edges")
    while True:
        low = saved(edges.groupBy("a").agg(F.min("b").alias("low")), "low")
        tied = edges.join(low, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b")).distinct()
        tied = saved(tied, "edges")
        up = saved(tied.groupBy("a").agg(F.min("b").alias("up")), "up")
        moved = tied.join(up.select(F.col("a").alias("b"), "up"), "b", "left")
        after = saved(moved.select("a", F.coalesce("up", "b").alias("b"), F.col("up").isNotNull()
                                   .alias("moved")).distinct(), "edges")
        state = after.agg(F.count("*").alias("n"), F.count_distinct("a").alias("nodes"),
                          F.max("moved").alias("moved")).first()
        if not state.n or (state.n == state.nodes and not state.moved):
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        edges = after.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Each document's duplicate class: ``doc_id`` and ``class_id``, the smallest id in the class.

    Equal texts are one class whatever their length, the empty text included; a null text is in a
    class of its own.  Different texts are linked if their distinct five-word shingles have a
    Jaccard similarity of at least ``similarity``, and a class holds all that links connect.

    Texts that share a band of their signatures are candidates.  Each is first compared with one
    text of its bucket, then with another one, which joins most of a large group of copies.  The
    texts of buckets that still hold several groups are then joined exactly, by rare shingles.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = saved(docs.mapInPandas(
        _signed, "doc_id long, content binary, bands array<long>"), "signatures")
    texts = saved(signed.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first_id")), "texts")
    rows = saved(signed.join(texts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                 .select("doc_id", F.explode("bands").alias("band")), "bands")
    heads = saved(rows.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"))
                  .where("n > 1"), "heads")
    shared = saved(rows.join(heads, "band").select("band", "doc_id", "head"), "shared")
    pairs = shared.where("doc_id <> head").select(
        F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    links = saved(similar_pairs(saved(pairs, "pairs"), docs, similarity), "links")
    groups = saved(components(links), "groups")
    for turn in range(_TURNS + 1):
        rest = _between_groups(shared, groups)
        if rest.isEmpty():
            break
        pairs = (_pairs_with_heads(rest, turn) if turn < _TURNS
                 else _pairs_by_rare_shingles(rest, docs, similarity))
        added = saved(similar_pairs(saved(pairs, "pairs"), docs, similarity), "links")
        if not added.isEmpty():
            groups = saved(_joined_groups(groups, added), "groups")
    of_text = texts.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "content", F.coalesce("component", "first_id").alias("class_id"))
    return signed.select("doc_id", "content").join(saved(of_text, "classes"), "content", "left") \
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after more links; only the groups that these connect are looked at again."""
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("id").alias(end), "component"), end, "left") \
            .withColumn(end, F.coalesce("component", end)).drop("component")
    merged = saved(components(links), "merged")
    kept = groups.join(merged.toDF("component", "whole"), "component", "left").select(
        "id", F.coalesce("whole", "component").alias("component"))
    return kept.unionByName(merged.join(groups, "id", "left_anti"))


def _between_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose band also holds texts of another group, with their group."""
    known = saved(shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("group")), "known")
    mixed = saved(known.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h"))
                  .where("g <> h").select("band"), "mixed")
    return saved(known.join(mixed, "band", "left_semi"), "rest")


def _pairs_with_heads(rest: DataFrame, turn: int) -> DataFrame:
    """Each row's text with one text of its band, drawn anew each turn, if their groups differ."""
    drawn = rest.groupBy("band").agg(F.min(F.struct(
        F.xxhash64("doc_id", "band", F.lit(turn)).alias("draw"), F.col("doc_id").alias("b"),
        F.col("group").alias("its"))).alias("head"))
    return rest.join(saved(drawn.select("band", "head.b", "head.its"), "heads"), "band") \
        .where("group <> its").select(F.col("doc_id").alias("a"), "b").distinct()


def _pairs_by_rare_shingles(rest: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts of different groups in ``rest`` that can reach the similarity.

    Order a text's n shingles from rare to frequent.  Two texts as similar as asked share one of
    their first n - ceil(similarity * n) + 1, so only those are joined."""

    members = saved(rest.select("doc_id", "group").distinct(), "members")
    wanted = _id_filter(members.select("doc_id"))

    def words(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part = part[wanted.has(_mixed_ids(part))]
            found = text_shingles(part["text"].fillna("").tolist())
            for doc_id, values in zip(part["doc_id"], found, strict=True):
                own = np.unique(values).view(np.int64)
                yield pd.DataFrame({"id": doc_id, "n": len(own), "shingle": own})

    rows = saved(docs.mapInPandas(words, "id long, n long, shingle long"), "words")
    known = saved(rows.groupBy("shingle").agg(F.count("*").alias("texts")), "counts")
    order = Window.partitionBy("id").orderBy("texts", "shingle")
    first = saved(rows.join(known, "shingle").withColumn("rank", F.row_number().over(order))
                  .where((F.col("rank") <= F.col("n") - F.ceil(F.col("n") * similarity) + 1)
                         & (F.col("texts") > 1))
                  .join(members.withColumnRenamed("doc_id", "id"), "id")
                  .select("id", "shingle", "group", "n", (F.col("n") - F.col("rank") + 1).alias("left")), "rare")
    other = first.select("shingle", F.col("id").alias("b"), F.col("group").alias("its"),
                         F.col("n").alias("n_b"), F.col("left").alias("left_b"))
    needed = (F.col("n") + F.col("n_b")) * (similarity / (1 + similarity)) - 1e-6
    return first.withColumnRenamed("id", "a").join(other, "shingle") \
        .where((F.col("group") != F.col("its")) & (F.col("a") < F.col("b"))
               & (F.least("left", "left_b") >= needed)).select("a", "b").distinct()
