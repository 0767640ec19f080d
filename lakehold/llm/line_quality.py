"""Document quality from a linear-chain conditional random field over a text's lines.

Every line is good or bad.  Its own features and those of the lines beside it speak for either,
and so do the labels of its neighbours.  The forward-backward algorithm gives each line's
probability of being good; their mean, weighted by length, is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lakehold.llm.memory import text_slices
from lakehold.llm.storage import drawn
from lakehold.llm.words import (
    SPACE,
    batches,
    in_repeated_runs,
    joined_bytes,
    span_hashes,
    word_spans,
)
from lakehold.session import ship_package

FEATURES = 7


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOLS, _STOPS = _flags(b"#*$%&|<>_=~^{}[]\\"), _flags(b"!?")
_CAPITALS, _DIGITS = _flags(bytes(range(65, 91))), _flags(bytes(range(48, 58)))


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines with a word, and the index of each text's first one."""
    data, begins = joined_bytes(texts)
    starts, ends = word_spans(data)
    line_ends = np.flatnonzero(data == 10)
    first_word = np.searchsorted(starts, np.append(0, line_ends))
    filled = np.diff(first_word) > 0
    if not filled.any():
        return np.zeros((0, FEATURES)), np.zeros(0), np.zeros(len(begins), np.int64)
    words = first_word[:-1][filled]
    at, stop = starts[words], line_ends[filled]
    edges = np.stack([at, stop], 1).ravel()

    def share(chosen: np.ndarray) -> np.ndarray:
        return np.add.reduceat(chosen, edges, dtype=np.int64)[::2] / (stop - at)

    again = in_repeated_runs(span_hashes(data, starts, ends), np.searchsorted(starts, begins), 3)
    held = np.diff(first_word)[filled]
    repeated = np.diff(np.append(0, np.cumsum(again))[np.append(words, len(starts))]) / held
    features = np.stack([
        np.sqrt(share(_SYMBOLS[data])), np.sqrt(share(_STOPS[data])), share(_CAPITALS[data]),
        share(_DIGITS[data]), share(~SPACE[data]), repeated, np.log1p(stop - at) / 8], 1)
    return features, (stop - at).astype(float), np.searchsorted(at, begins)


def _with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    filled = np.diff(first) > 0
    before[first[:-1][filled]] = 0
    after[first[1:][filled] - 1] = 0
    return np.concatenate([np.ones((len(features), 1)), features, before, after], 1)


def _add_up(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b)


def marginals(score: np.ndarray, steps: np.ndarray, first: np.ndarray) -> tuple:
    """Each line's probability of being good, and for each text the expected number of every kind
    of step between lines.

    ``score`` is the log odds of good that each line's features give; ``steps[x, y]`` the weight
    of label y after label x, with 0 for bad and 1 for good."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, longest = first[:-1][order], sizes.max(initial=0)
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    own = np.stack([np.zeros_like(score), score], 1)
    ahead, back = own.copy(), np.zeros_like(own)
    for t in range(1, longest):
        at = begin[:active[t]] + t
        for y in (0, 1):
            ahead[at, y] += _add_up(ahead[at - 1, 0] + steps[0, y], ahead[at - 1, 1] + steps[1, y])
    for t in range(longest - 1, 0, -1):
        at = begin[:active[t]] + t
        for x in (0, 1):
            back[at - 1, x] = _add_up(back[at, 0] + own[at, 0] + steps[x, 0],
                                      back[at, 1] + own[at, 1] + steps[x, 1])
    total = _add_up(*(ahead + back).T)
    good = np.exp((ahead + back)[:, 1] - total)
    inner = np.ones(len(score), bool)
    inner[first[:-1][sizes > 0]] = False
    at = np.flatnonzero(inner)
    pairs = np.exp(ahead[at - 1][:, :, None] + steps + (own + back)[at][:, None, :]
                   - total[at][:, None, None])
    return good, at, pairs


@dataclass(frozen=True)
class LineModel:
    """Weights of the features and steps, and how a text's mean becomes its score."""

    weights: np.ndarray
    steps: np.ndarray
    scale: tuple[float, float]
    prior: float

    def _means(self, features, lengths, first) -> np.ndarray:
        good, _, _ = marginals(_with_neighbours(features, first) @ self.weights, self.steps, first)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        weight = np.bincount(owner, lengths, len(first) - 1)
        mean = np.bincount(owner, lengths * good, len(first) - 1) / np.maximum(weight, 1)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.where(weight > 0, np.log(mean / (1 - mean)), np.nan)

    def score(self, texts: list[str]) -> np.ndarray:
        """Each text's probability of being good; the share of good ones if it has no words."""
        odds = self._means(*line_features(texts))
        score = 1 / (1 + np.exp(-(self.scale[0] * odds + self.scale[1])))
        return np.where(np.isnan(odds), self.prior, score)


def _fit(features, lengths, first, labels, passes: int) -> LineModel:
    """Gradient ascent on the likelihood of the texts' labels, given to all of their lines."""
    inputs, sizes = _with_neighbours(features, first), np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    each = 1 / np.maximum(sizes, 1)[owner]
    truth, n = labels[owner], max(len(sizes), 1)
    values = np.zeros(inputs.shape[1] + 4)
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, passes + 1):
        weights, steps = values[:-4], values[-4:].reshape(2, 2)
        good, at, pairs = marginals(inputs @ weights, steps, first)
        real = np.zeros_like(pairs)
        real[np.arange(len(at)), truth[at - 1], truth[at]] = 1
        gradient = np.concatenate([inputs.T @ (each * (truth - good)),
                                   (each[at, None, None] * (real - pairs)).sum(0).ravel()]) / n
        gradient -= 1e-4 * values
        speed = 0.9 * speed + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values += 0.2 * speed / (1 - 0.9**k) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = LineModel(values[:-4], values[-4:].reshape(2, 2), (1.0, 0.0), float(prior))
    odds = model._means(features, lengths, first)
    odds, target = odds[~np.isnan(odds)], labels[~np.isnan(odds)]
    scale = np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-(scale[0] * odds + scale[1])))
        rows = np.stack([odds, np.ones_like(odds)], 1)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag([0.1, 0.1])
        scale = scale + np.linalg.solve(curve, rows.T @ (target - p) - 0.1 * (scale - [1, 0]))
    return LineModel(model.weights, model.steps, (float(scale[0]), float(scale[1])), model.prior)


def train(labelled: DataFrame, most: int = 3000, passes: int = 120) -> LineModel:
    """Fit a model to at most ``most`` documents with ``text`` and ``quality`` (0 or 1), drawn by
    the hash of their ids; rows without a label are left out."""
    ship_package(labelled.sparkSession)

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for text, label in zip(part["text"].fillna(""), part["quality"], strict=True):
                features, lengths, _ = line_features([text])
                yield pd.DataFrame({"quality": [label], "lines": [len(lengths)],
                                    "found": [np.column_stack([features, lengths]).tobytes()]})

    some = drawn(labelled.where("quality is not null"), most).select("text", "quality")
    rows = some.mapInPandas(read, "quality int, lines long, found binary").toPandas()
    table = np.frombuffer(b"".join(map(bytes, rows["found"]))).reshape(-1, FEATURES + 1)
    first = np.append(0, np.cumsum(rows["lines"].to_numpy(np.int64))).astype(np.int64)
    return _fit(table[:, :-1], table[:, -1], first, rows["quality"].to_numpy(np.int64), passes)


def scored(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every document.

    Only whole texts are looked at; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].fillna("").tolist()
            found = [model.score(texts[piece]) for piece in batches(texts)]
            values = np.concatenate([*found, np.zeros(0)])
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": values,
                                "predicted": (values >= threshold).astype(int)})

    return docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, score double, predicted int")


def good(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all of their columns."""
    ship_package(docs.sparkSession)

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(parts):
            texts = [t or "" for t in part["text"].to_pylist()]
            kept = [model.score(texts[piece]) >= threshold for piece in batches(texts)]
            yield part.filter(pa.array(np.concatenate([*kept, np.zeros(0, bool)])))

    return docs.mapInArrow(keep, docs.schema)
