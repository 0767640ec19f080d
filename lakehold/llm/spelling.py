"""Spelling variants in a vocabulary, found by composing finite-state machines.

The vocabulary is an acceptor: a minimal automaton whose paths are the words.  Composed with a
transducer that makes exactly one edit, and with the acceptor again, it accepts the pairs of words
that differ by one inserted, deleted or replaced letter.

One edit leaves two of a word's three thirds as they are.  The vocabulary is therefore dealt by two
thirds at a time: a task reads the shared start from the initial state once and composes only what
lies beyond it, for words that also end alike.  Such a part has few free letters, so it stays
small however large the vocabulary grows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.storage import saved
from lakehold.session import ship_package

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Distinct words that a task counts before it passes the counts on.
_HELD = 200_000


def _counted(shortest: int, typo_rate: int):
    run = re.compile(f"[a-z\\u00C0-\\u00FF]{{{shortest},}}")

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for part in parts:
            for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                if not text:
                    continue
                seed = zlib.crc32(f"{doc_id}:".encode())
                text = text.encode("utf-8", "replace").translate(_LOWER).decode()
                for word, n in Counter(run.findall(text)).items():
                    drawn = zlib.crc32(word.encode(), seed)
                    if typo_rate and drawn % typo_rate == 0:
                        at = drawn % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < shortest:
                            continue
                    held[word] += n
                if len(held) > _HELD:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})

    return count


def vocabulary(docs: DataFrame, shortest: int = 6, fewest: int = 5, typo_rate: int = 0) -> DataFrame:
    """Words of at least ``shortest`` letters that the texts hold ``fewest`` times or more:
    ``word`` and ``n``.

    A word is a whole run of letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z in lower case.  With
    ``typo_rate`` r, about one in r distinct words of each document, drawn by the checksum of
    ``<doc_id>:<word>``, loses a letter: variants to test the grouping with.  Null texts have no
    words.  ``docs`` needs ``doc_id`` and ``text``."""
    ship_package(docs.sparkSession)
    counts = docs.select("doc_id", "text").mapInPandas(_counted(shortest, typo_rate),
                                                       "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


class State:
    """A state of an acceptor: whether a word may end here, where each letter leads, and the
    lengths of the shortest and longest rest."""

    __slots__ = ("final", "arcs", "shortest", "longest")

    def __init__(self, final: bool, arcs: dict[str, State]):
        self.final, self.arcs = final, arcs
        self.shortest = 0 if final else min(s.shortest for s in arcs.values()) + 1
        self.longest = max((s.longest + 1 for s in arcs.values()), default=0)


def acceptor(words: list[str]) -> State:
    """The smallest automaton that accepts just these distinct words, given in code-point order."""
    states: dict[tuple, State] = {}
    path: list[tuple[dict[str, State], bool]] = [({}, False)]

    def settle(depth: int, word: str) -> State:
        """Give the states deeper than ``depth`` on the path of ``word`` their final form."""
        state = None
        while len(path) > depth:
            arcs, final = path.pop()
            key = final, *((c, id(s)) for c, s in arcs.items())
            state = states.get(key)
            if state is None:
                state = states[key] = State(final, arcs)
            if path:
                path[-1][0][word[len(path) - 1]] = state
        return state

    last = ""
    for word in words:
        shared = 0
        for a, b in zip(last, word, strict=False):
            if a != b:
                break
            shared += 1
        settle(shared + 1, last)
        path += [({}, False) for _ in word[shared:]]
        path[-1] = path[-1][0], True
        last = word
    return settle(0, last)


def _common(left: State, right: State, barred: str | None) -> Iterator[str]:
    """Words that both states accept and that do not begin with the letter ``barred``."""
    rest = [(left, right, "")]
    while rest:
        a, b, read = rest.pop()
        if a.final and b.final:
            yield read
        for letter, to in a.arcs.items():
            other = b.arcs.get(letter)
            if (other is not None and (read or letter != barred)
                    and to.shortest <= other.longest and other.shortest <= to.longest):
                rest.append((to, other, read + letter))


def one_edit_pairs(start: State) -> Iterator[tuple[str, str]]:
    """Each pair of accepted words one edit apart, once; the second is as long or one longer.

    Before the edit both words follow the same path, after it they read the same letters.  Of
    equal letters in a row, the last one counts as the inserted one."""
    unedited = [(start, "")]
    while unedited:
        state, read = unedited.pop()
        arcs = list(state.arcs.items())
        for i, (letter, to) in enumerate(arcs):
            unedited.append((to, read + letter))
            for rest in _common(state, to, letter):
                yield read + rest, read + letter + rest
            for other, there in arcs[:i]:
                for rest in _common(to, there, None):
                    yield read + letter + rest, read + other + rest


def _near(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every word of every part, how many words it is near to and the best of them."""
    rows = chain.from_iterable(zip(p["size"], p["third"], p["shared"], p["word"], p["n"],
                                   strict=True) for p in parts)
    out = []
    for (size, third, _), group in groupby(rows, key=lambda r: r[:3]):
        counts = {word: n for *_, word, n in group}
        if len(counts) < 2:
            continue
        # What lies before and after the third that is free to differ.
        head, tail = ((0, size - size // 3), (size // 3, size // 3), (size - size // 3, 0))[third]
        found: dict[str, list] = {}
        any_word = next(iter(counts))
        before, after = any_word[:head], any_word[len(any_word) - tail:]
        free = sorted(w[head:len(w) - tail] for w in counts)
        for a, b in one_edit_pairs(acceptor(free)):
            a, b = before + a + after, before + b + after
            # Equally long pairs of the longer words, and pairs that also differ in no later third
            # than this one, belong to other parts.
            if min(len(a), len(b)) > size or third < 2 and a[:size - size // 3] == b[:size - size // 3] \
                    or third == 0 and a[:size // 3] == b[:size // 3]:
                continue
            for word, other in ((a, b), (b, a)):
                best = (-counts[other], other)
                entry = found.setdefault(word, [0, best])
                entry[0] += 1
                entry[1] = min(entry[1], best)
        out += [(word, near, -n, other) for word, (near, (n, other)) in found.items()]
        if len(out) > 50_000:
            yield pd.DataFrame(out, columns=["word", "n_near", "near_n", "near"])
            out = []
    yield pd.DataFrame(out, columns=["word", "n_near", "near_n", "near"]).astype(
        {"n_near": "int64", "near_n": "int64"})


def _parts(words: DataFrame) -> DataFrame:
    """Every word once for each two thirds that it may share with a near one as long as it, or
    with one that is a letter shorter."""
    sizes = words.withColumn("size", F.explode(F.expr(
        "filter(array(length(word), length(word) - 1), size -> size > 0)")))
    return sizes.select("word", "n", "size", F.posexplode(F.expr(
        "array(right(word, size - size div 3),"
        " concat(left(word, size div 3), right(word, size div 3)),"
        " left(word, size - size div 3))")).alias("third", "shared"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` links to their ends.  Every round doubles how far they reach,
    and a form is much more frequent than its word, so a few rounds are enough."""
    links = saved(links, "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = saved(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), "further"), "forms")
        if links.where("further is not null").isEmpty():
            return links.drop("further")
        links = links.drop("further")


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word's place among its spelling variants.

    ``words`` has distinct, non-empty ``word`` and their counts ``n``; other columns are ignored.
    Words are near if one edit turns one into the other.  Returns ``word``, ``n``, ``n_near``
    (its near words), ``form`` (the most frequent of them, of equals the first in code-point order, if
    it is at least ``ratio`` times as frequent as the word, else null), ``form_n`` and ``root``, where
    the forms end that start from the word."""
    ship_package(words.sparkSession)
    if ratio < 2:
        raise ValueError("a form must be more frequent than its word")
    words = saved(words.select("word", F.col("n").cast("long").alias("n")), "words")
    keys = ["size", "third", "shared"]
    near = _parts(words).repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        _near, "word string, n_near long, near_n long, near string")
    nothing = F.lit(None)
    every = near.withColumn("n", nothing.cast("long")).unionByName(words.select(
        "word", "n", F.lit(0).cast("long").alias("n_near"), nothing.cast("long").alias("near_n"),
        nothing.cast("string").alias("near")))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    judged = every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                                       best.alias("best"))
    enough = -F.col("best.rank") >= ratio * F.col("n")
    judged = saved(judged.select("word", "n", "n_near", F.when(enough, F.col("best.near")).alias("form"),
                                 F.when(enough, -F.col("best.rank")).alias("form_n")), "variants")
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
