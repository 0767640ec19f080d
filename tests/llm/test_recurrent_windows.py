"""Windows of the recurrent language model over texts of very different lengths."""

from __future__ import annotations

import numpy as np
import pytest

from lakehold.llm import recurrent_lm


def test_windows_stay_full_when_few_long_texts_are_left():
    sizes = np.array([4000] + [40] * 63)
    first = np.append(0, np.cumsum(sizes))
    ids = np.arange(first[-1]) % 50
    follow, _, _, _ = recurrent_lm._laid_out(ids, first, 64, 99)
    windows = list(recurrent_lm._windows(follow))
    assert len(windows) < 15
    assert sum((follow[t, :n] >= 0).sum() for t, n in windows) == len(ids)


def test_scores_do_not_depend_on_the_texts_beside():
    ids = np.random.default_rng(3).integers(0, 257, 3000)
    first = np.array([0, 2500, 2510, 2600, 3000])
    words = np.arange(1, 257, dtype=np.uint64)
    weights = recurrent_lm.initial(recurrent_lm.Counts(256, 256, words, np.ones(256, int), words))
    together = recurrent_lm.log_likelihoods(weights, ids, first)
    alone = [recurrent_lm.log_likelihoods(weights, ids[a:b], np.array([0, b - a]))[0]
             for a, b in zip(first[:-1], first[1:])]
    np.testing.assert_allclose(together, alone, rtol=1e-5)


def _small_model() -> dict:
    words = np.arange(1, 257, dtype=np.uint64)
    return recurrent_lm.initial(recurrent_lm.Counts(300, 256, words, np.ones(256, int), words))


def test_probabilities_of_all_next_words_add_up():
    every = np.arange(257)  # the last one stands for all words that are not the model's own
    states = np.tile(np.linspace(-1, 1, recurrent_lm.HIDDEN, dtype=np.float32), (257, 1))
    logs = recurrent_lm._outputs(_small_model(), states, every, None)[0]
    assert np.exp(logs).sum() == pytest.approx(1, rel=1e-5)


def test_a_word_takes_one_node_of_each_level():
    follow, last = np.full((6, 4), 200), np.full((6, 4), 7)
    state = np.zeros((4, recurrent_lm.HIDDEN), np.float32)
    gradient, _, touched = recurrent_lm._gradient(_small_model(), follow, last, state)
    for name in (k for k in gradient if k.startswith("tree")):
        used = np.flatnonzero(np.abs(gradient[name]).sum((1, 2)))
        assert len(used) == 1 and used.tolist() == touched[name].tolist()
