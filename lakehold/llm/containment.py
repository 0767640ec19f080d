"""Benchmark items inside documents: MinHash containment search by item size, then an exact count.

A short item hardly changes the MinHash of a long document.  Items are therefore divided by their
number of shingles, and for each size class a document is looked at in overlapping windows of
twice the class's size, so that every passage of an item's length lies in one that it fills by a
fair part.  Documents without any of the items' MinHash shingles are passed over at once.

Items of fewer words than a shingle are looked up by their own words in a row instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.filters import IdFilter
from lakehold.llm.storage import saved
from lakehold.llm.words import mix, text_shingles
from lakehold.session import ship_package

HASHES = 32
SHINGLE_WORDS = 5
_FOUND = "doc_id long, item_id long, shared long, containment double"
_FACTORS = np.random.default_rng(7).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) \
    + np.uint64(1)


def _size_class(shingles: int) -> int:
    """Classes grow by the root of two from a single shingle on; class j holds items of up to
    ``_class_size(j)``."""
    return int(np.ceil(2 * np.log2(max(shingles, 1)) - 1e-9))


def _class_size(j: int) -> int:
    return int(np.ceil(2 ** (j / 2) - 1e-9))


def _keys(lowest: np.ndarray, j: int) -> np.ndarray:
    """Join keys of the lowest hash values, one column for each of the hash functions."""
    return mix(lowest + np.arange(HASHES, dtype=np.uint64) + np.array([HASHES * j], np.uint64)
               ).view(np.int64)


def _index(items: DataFrame) -> DataFrame:
    """Each item's MinHash keys with the shingles that they come from."""

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].fillna("").tolist()
            sizes = [len(words) for words in text_shingles(texts, 1)]
            for item_id, n, values in zip(part["item_id"], sizes, text_shingles(texts), strict=True):
                own = np.unique(values)
                if n >= SHINGLE_WORDS:
                    hashed = own[:, None] * _FACTORS
                    at, j = hashed.argmin(0), _size_class(len(own))
                    yield pd.DataFrame({"item_id": item_id, "size_class": j,
                                        "key": _keys(hashed.min(0), j),
                                        "shingle": own[at].view(np.int64)})

    return items.select("item_id", "text").mapInPandas(
        sign, "item_id long, size_class int, key long, shingle long")


def _phrases(items: DataFrame) -> DataFrame:
    """Items of fewer words than a shingle: their number of words and the hash of all of them."""

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].fillna("").tolist()
            sizes = [len(words) for words in text_shingles(texts, 1)]
            rows = [(item_id, n, next(text_shingles([text], n)).view(np.int64)[0])
                    for item_id, text, n in zip(part["item_id"], texts, sizes, strict=True)
                    if 0 < n < SHINGLE_WORDS]
            yield pd.DataFrame(rows, columns=["item_id", "words", "key"])

    return items.select("item_id", "text").mapInPandas(sign, "item_id long, words int, key long")


def _with_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Documents that have all words of a short item in a row."""
    sizes = [r.words for r in phrases.select("words").distinct().collect()]
    likely = IdFilter.of(phrases.select("key"))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].fillna("").tolist()
            for n in sizes:
                for doc_id, values in zip(part["doc_id"], text_shingles(texts, n), strict=True):
                    known = np.unique(values[likely.has(values)]).view(np.int64)
                    if len(known):
                        yield pd.DataFrame({"doc_id": doc_id, "words": n, "key": known})

    return docs.mapInPandas(search, "doc_id long, words int, key long").join(
        phrases, ["words", "key"]).select("doc_id", "item_id", F.lit(1).cast("long").alias("shared"),
                                          F.lit(1.0).alias("containment")).distinct()


def _window_keys(hashed: np.ndarray, known: np.ndarray, j: int) -> np.ndarray:
    """Keys of the windows over a text's shingles whose lowest shingle may be an item's."""
    lowest = np.minimum.reduceat(hashed, np.arange(0, len(hashed), _class_size(j)), axis=0)
    if len(lowest) > 1:
        lowest = np.minimum(lowest[:-1], lowest[1:])
    wanted = np.stack([np.isin(lowest[:, k], hashed[known, k]) for k in range(HASHES)], 1)
    return np.unique(_keys(lowest, j)[wanted])


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``shared`` and ``containment``
    (the number and share of the item's distinct five-word shingles that the document has).

    An item of fewer than five words counts as one shingle, and a document has it if it has these words in
    a row; null and empty texts hold nothing and are in nothing.  ``docs`` needs ``doc_id`` and ``text``, ``items`` needs
    ``item_id`` and ``text``; other columns are ignored, and repeated rows count once."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    index = saved(_index(items), "item-index")
    likely = IdFilter.of(index.select("shingle"))
    classes = sorted(r.size_class for r in index.select("size_class").distinct().collect())

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = text_shingles(part["text"].fillna("").tolist())
            for doc_id, values in zip(part["doc_id"], found, strict=True):
                known = likely.has(values)
                if known.any():
                    hashed = values[:, None] * _FACTORS
                    keys = [_window_keys(hashed, known, j) for j in classes]
                    yield pd.DataFrame({"doc_id": doc_id, "key": np.concatenate(keys)})

    hits = saved(docs.mapInPandas(search, "doc_id long, key long"), "hits")
    pairs = saved(hits.join(index.select("key", "item_id"), "key").select("doc_id", "item_id")
                  .distinct(), "candidates")

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for pair in zip(part["doc_id"], part["item_id"],
                            text_shingles(part["text"].tolist()),
                            text_shingles(part["item"].tolist()), strict=True):
                own = np.unique(pair[3])
                both = int(np.isin(own, pair[2]).sum())
                if both >= containment * len(own):
                    rows.append((pair[0], pair[1], both, both / len(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "shared", "containment"])

    texts = items.select("item_id", F.col("text").alias("item"))
    found = pairs.join(docs, "doc_id").join(texts, "item_id").distinct().mapInPandas(
        count, _FOUND) if classes else docs.sparkSession.createDataFrame([], _FOUND)
    phrases = saved(_phrases(items), "short-items")
    return found if phrases.isEmpty() else found.unionByName(_with_phrases(docs, phrases))
