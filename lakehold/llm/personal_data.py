"""Personal data in texts: patterns, and a skip-chain conditional random field over mentions.

Patterns with checks find email addresses, IP addresses, card numbers and phone numbers.  Anything
else that looks a little like one is a doubtful mention.  All mentions of a document form a chain,
and mentions with the same or similar characters are joined by skip edges whatever lies between
them.  Loopy message passing lets what is certain in one place settle what is doubtful in another,
such as a phone number that is repeated without its country code.  Where the patterns find nothing,
doubtful mentions are judged by their looks and by each other.  The weights of looks, neighbours
and skip edges are learned together.  The patterns find every valid card
number and IP address, so any other number is one only if it resembles a valid one of its document.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.memory import text_slices
from lakehold.llm.storage import drawn
from lakehold.session import ship_package

KINDS = ("email", "ip", "card", "phone")
_CHECKED = ("ip", "card")
_LABELS = len(KINDS) + 1
_ALIKE = 6.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DOUBTFUL = re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}|\(?[0-9][0-9().\x20-]{5,30}[0-9](?![0-9])")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all that the patterns find, by kind and start, in code points."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def doubtful_spans(text: str, sure: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Spans that look like personal data and don't touch what the patterns found."""
    if "@" not in text and not _DIGIT.search(text):
        return []
    taken = sorted((start, end) for _, start, end in sure)
    free, at = [], 0
    for start, end in [*taken, (len(text), len(text))]:
        free += [m.span() for m in _DOUBTFUL.finditer(text, at, max(at, start))]
        at = max(at, end)
    return free


def _features(mention: str) -> np.ndarray:
    """What a mention looks like, without the marks that the patterns insist on."""
    digits = len(_NO_DIGIT.sub("", mention))
    at = "@" in mention
    return np.array([1, at, not at and mention.count(".") == 3, not at and digits >= 16,
                     not at and 8 <= digits <= 15, not at and digits < 8,
                     not at and any(c in mention for c in "() -")], float)


def _keys(mention: str) -> list[str]:
    """Mentions that have a key in common are the same or similar."""
    if "@" in mention:
        name = mention.lower().strip(".,;:!?<>()[]\"'")
        return [name, name.split("@")[0] + "@"]
    digits = _NO_DIGIT.sub("", mention)
    return [digits, "end " + digits[-9:], "start " + digits[:12]] if len(digits) >= 7 else []


@dataclass(frozen=True)
class MentionModel:
    """Weights for labels 0 (nothing) and 1 to 4 (``KINDS``)."""

    looks: np.ndarray
    chain: np.ndarray
    skip: float


class MentionField:
    """Mentions, neighbouring pairs and skip edges of any number of documents, and the messages
    that run along the edges.

    ``looks`` has a row for each mention; ``chain`` and ``skips`` are pairs of row numbers."""

    def __init__(self, looks: np.ndarray, chain: list, skips: list):
        self.looks, self.n_chain = looks, len(chain)
        self.ends = np.array([*chain, *skips], np.int64).reshape(-1, 2).T
        self.sent = np.zeros((2, self.ends.shape[1], _LABELS))  # to the second, to the first

    def _along(self, rest: np.ndarray, chain: np.ndarray, skip: np.ndarray) -> np.ndarray:
        return np.concatenate([rest[:self.n_chain] @ chain, rest[self.n_chain:] @ skip])

    def settle(self, model: MentionModel, known: np.ndarray, rounds: int = 15) -> np.ndarray:
        """Label probabilities by ``rounds`` of loopy message passing; ``known`` has the labels
        that are certain, and -1 for the others."""
        own = self.looks @ model.looks
        own[known >= 0] = -30.0
        own[known >= 0, known[known >= 0]] = 0.0
        chain, skip = np.exp(model.chain), np.exp(np.eye(_LABELS) * model.skip)
        first, second = self.ends
        for turn in range(rounds + 1 if len(first) else 1):
            belief = own.copy()
            np.add.at(belief, second, self.sent[0])
            np.add.at(belief, first, self.sent[1])
            # What each end of an edge believes without the message from the other end.
            self.rest = [_normal(belief[first] - self.sent[1]), _normal(belief[second] - self.sent[0])]
            if turn < rounds:
                new = np.stack([self._along(self.rest[0], chain, skip),
                                self._along(self.rest[1], chain.T, skip)])
                self.sent = 0.5 * (self.sent + np.log(new / new.sum(2, keepdims=True)))
        return _normal(belief)

    def agreement(self, model: MentionModel) -> tuple[np.ndarray, float]:
        """After ``settle``: how often labels are expected to follow each other, and how many skip
        edges to join equal labels."""
        n, (a, b) = self.n_chain, self.rest
        pairs = a[:n, :, None] * np.exp(model.chain) * b[:n, None]
        same, every = (a[n:] * b[n:]).sum(1) * np.exp(model.skip), a[n:].sum(1) * b[n:].sum(1)
        different = every - same / np.exp(model.skip)
        return (pairs / pairs.sum((1, 2), keepdims=True)).sum(0), (same / (same + different)).sum()


def _normal(odds: np.ndarray) -> np.ndarray:
    p = np.exp(odds - odds.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _mentions(text: str, base: list) -> tuple[list[tuple[int, int, int]], list[list[str]], list]:
    """All mentions in order as (start, end, label), with -1 for doubtful ones, their keys, and the
    pairs that skip edges join: each mention and the last one before it with the same key."""
    mentions = sorted([(start, end, KINDS.index(kind) + 1) for kind, start, end in base]
                      + [(*span, -1) for span in doubtful_spans(text, base)])
    keys = [_keys(text[start:end]) for start, end, _ in mentions]
    last, skips = {}, []
    for i, own in enumerate(keys):
        skips += [(last[key], i) for key in own if key in last]
        last |= dict.fromkeys(own, i)
    return mentions, keys, skips


def all_spans(text: str, model: MentionModel) -> tuple[list, list]:
    """The patterns' spans, and those together with what the model adds, by kind and start."""
    base = pattern_spans(text)
    mentions, keys, skips = _mentions(text, base)
    if len(mentions) == len(base):
        return base, base
    valid = {(label, key) for (_, _, label), own in zip(mentions, keys, strict=True) for key in own}
    field = MentionField(np.stack([_features(text[start:end]) for start, end, _ in mentions]),
                         [(i, i + 1) for i in range(len(mentions) - 1)], skips)
    chance = field.settle(model, np.array([label for _, _, label in mentions]))
    added = []
    for (start, end, label), own, p in zip(mentions, keys, chance, strict=True):
        best = int(p.argmax())
        if label < 0 and best > 0 and p[best] > 0.5 and (
                KINDS[best - 1] not in _CHECKED or any((best, key) in valid for key in own)):
            added.append((KINDS[best - 1], start, end))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def _examples(text: str) -> list[tuple[int, list[float], list[int]]]:
    """Label, looks and earlier partners of each mention of a text.

    Doubtful mentions are examples of nothing, unless they resemble one that the patterns found:
    their label is then unknown (-1)."""
    mentions, keys, skips = _mentions(text, pattern_spans(text))
    found = {key for (_, _, label), own in zip(mentions, keys, strict=True) if label > 0 for key in own}
    partners = [[] for _ in mentions]
    for a, b in skips:
        partners[b].append(a)
    return [(label if label > 0 or found.intersection(own) else 0,
             _features(text[start:end]).tolist(), before)
            for (start, end, label), own, before in zip(mentions, keys, partners, strict=True)]


def fit(labels: np.ndarray, field: MentionField, steps: int = 150) -> MentionModel:
    """Weights of looks, chain and skip edges, learned together.

    Each step compares what the field expects where the known ``labels`` are given with what it
    expects without them, and moves all weights towards the former.  Where there are no examples,
    looks and neighbours say nothing, and repeated mentions are taken to have the same label."""
    given, free = field, copy.deepcopy(field)
    sizes = [field.looks.shape[1] * _LABELS, _LABELS**2, 1]
    start, mean, spread = (np.zeros(sum(sizes)) for _ in range(3))
    start[-1] = _ALIKE
    weights = start.copy()
    unknown = np.full(len(labels), -1)

    def model() -> MentionModel:
        looks, chain, skip = np.split(weights, np.cumsum(sizes)[:-1])
        return MentionModel(looks.reshape(-1, _LABELS), chain.reshape(_LABELS, _LABELS), float(skip[0]))

    for step in range(1, steps + 1 if len(labels) else 1):
        expected, now = [], model()
        for side, known in ((given, labels), (free, unknown)):
            chance = side.settle(now, known, rounds=3)  # messages go on from the step before
            chain, same = side.agreement(now)
            expected.append(np.concatenate([(side.looks.T @ chance).ravel(), chain.ravel(), [same]]))
        slope = (expected[0] - expected[1] - 0.1 * (weights - start)) / len(labels)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return model()


def train(docs: DataFrame, most: int = 4000) -> MentionModel:
    """Learn from what the patterns find, in at most ``most`` documents with mentions, drawn by
    the hash of their ids.  Repeated rows count as often as they are there."""
    ship_package(docs.sparkSession)

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [_examples(text) for text in part["text"].fillna("")]
            yield pd.DataFrame([list(zip(*rows, strict=True)) for rows in found if rows],
                               columns=["labels", "looks", "partners"])

    likely = drawn(docs.select("doc_id", "text").where("text rlike '[0-9@]'"), most)
    rows = likely.mapInPandas(
        read, "labels array<long>, looks array<array<double>>, partners array<array<long>>").collect()
    labels, looks, chain, skips = [], [], [], []
    for row in rows:
        at = len(labels)
        chain += [(at + i, at + i + 1) for i in range(len(row.labels) - 1)]
        skips += [(at + a, at + b) for b, before in enumerate(row.partners) for a in before]
        labels += row.labels
        looks += row.looks
    looks = np.array(looks, float).reshape(-1, len(_features("")))
    return fit(np.array(labels, np.int64), MentionField(looks, chain, skips))


def found_spans(docs: DataFrame, model: MentionModel) -> DataFrame:
    """``doc_id``, ``base`` and ``spans``: the patterns' spans, and all spans with the model's.

    A span is a struct of ``kind``, ``start`` and ``end`` in code points; they are in the order of
    ``KINDS``, then by start.  A null or empty text has none.  Other columns are ignored."""
    ship_package(docs.sparkSession)
    span = "array<struct<kind:string,start:int,end:int>>"

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        for part in parts:
            found = [all_spans(t, model) for t in part["text"].fillna("")]
            yield pd.DataFrame({"doc_id": part["doc_id"], "base": [named(b) for b, _ in found],
                                "spans": [named(s) for _, s in found]})

    return docs.select("doc_id", "text").mapInPandas(
        find, f"doc_id long, base {span}, spans {span}")


def _masked(text: str | None, model: MentionModel) -> str | None:
    spans = all_spans(text, model)[1] if text else []
    cut, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if end > at:
            cut += [text[at:max(at, start)], f"<{kind}>"]
            at = end
    return "".join([*cut, text[at:]]) if cut else text


def masked(docs: DataFrame, model: MentionModel) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    All columns stay, in their order; ``n_chars``, if there, follows the new text.  A null text
    stays null."""
    ship_package(docs.sparkSession)

    def mask(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(parts):
            at = part.schema.names.index("text")
            field = part.schema.field(at)
            texts = [_masked(t, model) for t in part.column(at).to_pylist()]
            yield part.set_column(at, field, pa.array(texts, field.type))

    changed = docs.mapInArrow(mask, docs.schema)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else changed
