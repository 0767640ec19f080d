"""What mixed predictions save when ids are coded."""

import numpy as np

from lakehold.llm.range_coder import decode_blocks, encode_blocks


def _bits(ids: np.ndarray, vocabulary: int) -> float:
    blocks = encode_blocks(ids, vocabulary)
    assert (decode_blocks(blocks, len(ids), vocabulary) == ids).all()
    return 8 * sum(map(len, blocks)) / len(ids)


def test_ids_that_follow_from_the_last_one_take_fewer_bits():
    rng = np.random.default_rng(1)
    after, ids = rng.permutation(500), [0]
    for _ in range(20_000):
        ids.append(int(after[ids[-1]]) if rng.random() < 0.8 else int(rng.integers(500)))
    chained = np.array(ids)
    order_0 = np.log2(500)  # all ids are about equally frequent
    assert _bits(chained, 500) < 0.7 * order_0
    assert _bits(rng.permutation(chained), 500) < 1.1 * order_0


def test_two_models_that_agree_add_up():
    # Both the last id and the last two foretell the next one.
    assert _bits(np.tile(np.arange(50), 400), 50) < 0.3


def test_blocks_that_end_early_and_single_ids():
    for n in (1, 2, 31, 33, 4096, 4097, 8191):
        _bits(np.arange(n) % 7, 7)
    _bits(np.zeros(5000, np.int64), 1)


def test_small_vocabularies_round_trip():
    rng = np.random.default_rng(2)
    for vocabulary in (2, 3, 10, 50):
        for n in (100, 5000, 20_000):
            _bits(rng.integers(0, vocabulary, n), vocabulary)
