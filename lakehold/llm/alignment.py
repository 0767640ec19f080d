"""Which tokens of two vocabularies stand for the same bytes of a text.

Both vocabularies cut a text into tokens; where a token of each ends at the same byte, both can be
cut.  These common ends are found by galloping: every end of the shorter list leaps ahead in the
longer one, in steps that double, and a binary search settles the last leap.  The tokens between
two common ends are a group, and each token of one side is linked with each of the other there.

A pair of token ids counts the documents that link it.  There are too many pairs to send them all
to every task, so the counts of the most frequent ones are sent (at most ``MOST_SENT``), and the few
links whose pair is rarer are joined with the stored counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.storage import saved
from lakehold.llm.words import batches
from lakehold.session import ship_package

#: Pairs whose counts are sent to every task, at 17 bytes each.
MOST_SENT = 1 << 20
#: Neither vocabulary joins what is before such a piece with what is in it.
_PIECE = re.compile(r"[ \n]*[^ \n]+(?:[ \n]+\Z)?")
_OTHER_SPACE = re.compile(r"[^\S \n]|[\x1c-\x1f]")


def common_ends(shorter: Sequence[int], longer: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Places of the numbers that both ascending lists hold."""
    at, size = 0, len(longer)
    for i, end in enumerate(shorter):
        step = 1
        while at + step < size and longer[at + step] < end:
            at, step = at + step, 2 * step
        at = bisect_left(longer, end, at, min(at + step + 1, size))
        if at == size:
            return
        if longer[at] == end:
            yield i, at


def _byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairAligner:
    """Aligns the tokens of a byte-level file of ``tokenizers`` (A) and a ``sentencepiece`` model
    (B), and remembers up to ``remembered`` pieces of texts."""

    def __init__(self, path_a: str, path_b: str, remembered: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self._a.encode_special_tokens = True
        alphabet = _byte_level_alphabet()
        tokens = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self._bytes_a = [bytes(alphabet.get(c, 63) for c in t) for t in tokens]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i)
                         else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.ids_b = len(pieces)
        # Whether a piece's tokens are the same with any text before it.
        self._cuts = not any("\n" in p or "▁" in p.lstrip("▁") for p in pieces)
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._groups: list[str | None] = []  # as text; null where the bytes are not the text's
        self._sizes_a: list[int] = []
        self._sizes_b: list[int] = []
        self._links: list[bytes] = []  # 64-bit integers

    def _pieces(self, text: str) -> list[str]:
        text = " " + text
        if not self._cuts or _OTHER_SPACE.search(text) or not text.strip(" \n"):
            return [text]
        return _PIECE.findall(text)

    def _align(self, piece: str, ids_a: list[int], ids_b: list[int]) -> None:
        parts_a, parts_b = [self._bytes_a[i] for i in ids_a], [self._bytes_b[i] for i in ids_b]
        if not b"".join(parts_a) == b"".join(parts_b) == piece.encode():
            self._groups.append(None)
            self._sizes_a.append(0)
            self._sizes_b.append(0)
            self._links.append(b"")
            return
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        if len(ends_a) <= len(ends_b):
            cuts = [(i + 1, j + 1) for i, j in common_ends(ends_a, ends_b)]
        else:
            cuts = [(i + 1, j + 1) for j, i in common_ends(ends_b, ends_a)]
        shown, links = [], []
        for (a, b), (end_a, end_b) in pairwise([(0, 0), *cuts]):
            if end_a - a == 1 == end_b - b:
                shown.append(f"{ids_a[a]}|{ids_b[b]}")
                links.append(ids_a[a] * self.ids_b + ids_b[b])
                continue
            group_a, group_b = ids_a[a:end_a], ids_b[b:end_b]
            shown.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, group_b)))
            links += [x * self.ids_b + y for x in group_a for y in group_b] \
                if len(group_a) * len(group_b) < 1000 \
                else np.add.outer(np.array(group_a) * self.ids_b, group_b).ravel().tolist()
        self._groups.append(";".join(shown))
        self._sizes_a.append(len(ids_a))
        self._sizes_b.append(len(ids_b))
        self._links.append(array("q", links).tobytes())

    def _learn(self, pieces: list[str]) -> None:
        coded_a = self._a.encode_batch_fast(pieces, add_special_tokens=False)
        # B puts a space before a text; before a line feed, that space is a token of its own.
        coded_b = self._b.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        for piece, a, b in zip(pieces, coded_a, coded_b, strict=True):
            self._known[piece] = len(self._groups)
            self._align(piece, a.ids, b if piece[0] == " " else b[1:])

    def align(self, texts: Sequence[str]) -> Iterator[tuple]:
        """For each text its numbers of tokens of A and B, of groups and of links, its groups as text
        (null if it has no tokens), its distinct linked pairs (the id of A times the number of ids
        of B, plus the id of B) and how often each is linked."""
        cut = [self._pieces(t) if t else [] for t in texts]
        if len(self._known) > self._remembered:
            self._forget()
        known = self._known
        new = {p for pieces in cut for p in pieces if p not in known}
        if new:
            self._learn(list(new))
        for pieces in cut:
            at = [known[p] for p in pieces]
            groups = [self._groups[i] for i in at]
            if not groups or None in groups:
                yield 0, 0, 0, 0, None, np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            n_a, n_b = (sum([sizes[i] for i in at]) for sizes in (self._sizes_a, self._sizes_b))
            groups = ";".join(groups)
            links = np.frombuffer(b"".join([self._links[i] for i in at]), np.int64)
            yield n_a, n_b, groups.count("|"), len(links), groups, *np.unique(
                links, return_counts=True)


@cache
def aligner(path_a: str, path_b: str) -> PairAligner:
    """The aligner of two vocabularies, kept by each Python process that uses it."""
    return PairAligner(path_a, path_b)


def _aligned(path_a: str, path_b: str):
    def align(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for part in parts:
            texts = part["text"].fillna("").tolist()
            for piece in batches(texts):
                found = pd.DataFrame(aligner(path_a, path_b).align(texts[piece]), columns=[
                    "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                found["groups"] = [hashlib.sha256(g.encode()).hexdigest() if g else ""
                                   for g in found["groups"]]
                yield found.assign(doc_id=part["doc_id"].to_numpy()[piece],
                                   row=np.arange(row, row + len(found)))
                row += len(found)

    return align


_SIZES = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"


def _pair_counts(linked: DataFrame, ids_b: int) -> DataFrame:
    """How many documents link each pair, and whether no other pair of its id of A has more."""
    counts = saved(linked.select(F.explode("pairs").alias("pair")).groupBy("pair")
                   .agg(F.count("*").alias("n")), "pair-counts")
    first = F.expr(f"pair div {ids_b}")
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # one row per id of A
    return saved(counts.withColumn("a", first).join(F.broadcast(most), "a")
                 .select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")


def _fewest_sent(counts: DataFrame) -> int:
    """The smallest power of two so that at most ``MOST_SENT`` pairs are counted as often."""
    sizes = {r.power: r.pairs for r in counts.groupBy(
        F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("pairs")).collect()}
    power, sent = 63, 0
    while power and sent + sizes.get(power - 1, 0) <= MOST_SENT:
        power -= 1
        sent += sizes.get(power, 0)
    return 1 << power


def aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document.

    ``path_a`` is a byte-level file of ``tokenizers``, which gets each text after a space, ``path_b`` a
    ``sentencepiece`` model that puts that space there itself; special tokens in texts are plain
    text.  Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens
    within groups), ``n_best`` (links whose pair is linked in no fewer documents than any other of
    its id of A), ``count_sum`` (the sum of the pairs' documents over the links) and ``groups_sha256``
    (of the groups written as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that a vocabulary cannot give back, have zeros and an empty
    string.  Rows with equal ids are documents of their own.  ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored."""
    ship_package(docs.sparkSession)
    linked = saved(docs.select("doc_id", "text").mapInPandas(
        _aligned(path_a, path_b), f"{_SIZES}, pairs array<long>, times array<long>"), "linked-tokens")
    counts = _pair_counts(linked, aligner(path_a, path_b).ids_b)
    fewest = _fewest_sent(counts)
    sent = counts.where(F.col("n") >= fewest).toArrow().sort_by("pair")
    keys, n, best = (sent[c].to_numpy() for c in ("pair", "n", "best"))

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            empty = [np.zeros(0, np.int64)]
            pairs, times = (np.concatenate([*part[c], *empty]) for c in ("pairs", "times"))
            owner = np.repeat(np.arange(len(part)), part["pairs"].map(len))
            at = np.searchsorted(keys, pairs)
            held = at < len(keys)
            held[held] = keys[at[held]] == pairs[held]
            sums = np.zeros((2, len(part)), np.int64)
            np.add.at(sums[0], owner[held], times[held] * best[at[held]])
            np.add.at(sums[1], owner[held], times[held] * n[at[held]])
            bounds = np.cumsum(np.bincount(owner[~held], minlength=len(part)))[:-1]
            yield part.drop(columns=["pairs", "times"]).assign(
                n_best=sums[0], count_sum=sums[1], rare=np.split(pairs[~held], bounds),
                rare_times=np.split(times[~held], bounds))

    summed = saved(linked.mapInPandas(
        add, f"{_SIZES}, n_best long, count_sum long, rare array<long>, rare_times array<long>"),
        "linked-tokens")
    rare = summed.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link")).select(
        "row", F.col("link.rare").alias("pair"), F.col("link.rare_times").alias("times"))
    rest = rare.join(counts.where(F.col("n") < fewest), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("n")).alias("more"))
    zero = F.lit(0).cast("long")
    return summed.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", zero)).alias("count_sum"),
        F.col("groups").alias("groups_sha256"))
