"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from lakehold.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if one_edit(word, o))
        fits = near and -near[0][0] >= ratio * n
        rows[word] = (n, len(near), near[0][1] if fits else None, -near[0][0] if fits else None)
    roots = {}
    for word in rows:
        root = word
        while rows[root][2]:
            root = rows[root][2]
        roots[word] = root
    return {w: (*r, roots[w]) for w, r in rows.items()}


def found(df) -> dict[str, tuple]:
    rows = df.select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("letters, longest", [("ab", 7), ("aé", 9), ("abcdefgh", 4)])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters, longest):
    rng = random.Random(letters)
    words = {"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(300)}
    counts = {w: 5 * 3 ** rng.randint(0, 8) for w in sorted(words)}
    df = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()],
                               "word string, n long, root string")
    assert found(spelling.variants(df)) == expected(counts, 5)


def test_very_long_words_and_no_words(spark):
    long = "x" * 30_000
    counts = {long: 5, long + "x": 100, long[:-1] + "y": 7, "y" + long: 5}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(spelling.variants(df)) == expected(counts, 5)
    assert spelling.variants(df.where("n < 0")).isEmpty()


def test_vocabulary_counts_whole_runs_of_letters(spark, docs, texts):
    counts = Counter()
    for doc_id, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = zlib.crc32(f"{doc_id}:{word}".encode())
            if drawn % 7 == 0:
                word = word[:drawn % len(word)] + word[drawn % len(word) + 1:]
            counts[word] += len(word) >= 4
    got = {r.word: r.n for r in spelling.vocabulary(docs, 4, 2, typo_rate=7).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 2}


def test_acceptor_shares_equal_endings():
    start = spelling.acceptor(["bat", "bats", "cat", "cats"])
    assert start.arcs["b"] is start.arcs["c"]
    pairs = [sorted(pair) for pair in spelling.one_edit_pairs(start)]
    assert sorted(pairs) == [["bat", "bats"], ["bat", "cat"], ["bats", "cats"], ["cat", "cats"]]
