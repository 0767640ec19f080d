"""Pieces of texts that are remembered cost little time when they come again, and little memory."""

from __future__ import annotations

import sys
import tracemalloc
from itertools import islice, product

import pytest

from lakehold.llm.alignment import PairAligner
from lakehold.llm.tokens import PieceEncoder, tokenizer_file


def made_up_words(n: int) -> list[str]:
    return ["".join(w) for w in islice(product("aeinrst", repeat=6), n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_known_words_beside_a_new_one_take_no_steps_of_their_own(name):
    encoder = PieceEncoder(tokenizer_file(name))
    known = " ".join(made_up_words(5000))
    before, steps = encoder.encode([known]), 0

    def count(frame, event, arg):
        nonlocal steps
        steps += event == "line"
        return count

    traced = sys.gettrace()
    sys.settrace(count)
    try:
        after = encoder.encode([known + " unheard"])
    finally:
        sys.settrace(traced)
    assert after[0].startswith(before[0]) and len(after[0]) > len(before[0])
    assert steps < 1000


def test_aligned_pieces_take_little_memory():
    aligner = PairAligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    text = " ".join(made_up_words(5000))
    tracemalloc.start()
    try:
        for _ in aligner.align([text]):
            pass
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 5000 * 365
