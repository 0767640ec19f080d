"""Hashes of words and word shingles, computed for many texts at once.

A word is a run of bytes other than the ASCII white space characters (space, tab, line feed,
vertical tab, form feed, carriage return).  A shingle is ``size`` words in a row; a text of fewer
words than that has one shingle made of all of them, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from lakehold.llm.memory import release

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits of the result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def batches(texts: Sequence[str], chars: int = 1 << 20) -> Iterator[slice]:
    """Slices of consecutive texts with about ``chars`` characters, to bound working memory.

    A text longer than that gets a slice of its own."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def joined_bytes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with a line feed after each, and where each text begins and the
    last one ends."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    bounds = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=bounds[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), bounds


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words begin and end."""
    edges = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for the bytes of each of the given spans, which must not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    chars = data[place + np.repeat(starts, sizes)].astype(np.uint64) + np.uint64(1)
    weights = _WEIGHTS[place & 255]
    if sizes.max() > 256:
        weights = weights + (place >> 8).astype(np.uint64) * _STEP
    return mix(np.add.reduceat(chars * weights, first) + sizes.astype(np.uint64))


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more at the end)."""
    data, bounds = joined_bytes(texts)
    starts, ends = word_spans(data)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, and the index of each text's first one, from the results
    of ``word_hashes``."""
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(made, out=first[1:])
    at = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], made)
    last = np.repeat(bounds[1:], made)
    total = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        here = padded[at + k]
        total = total * _STEP + np.where(at + k < last, here, np.uint64(0))
    return mix(total), first


def text_shingles(texts: Sequence[str], size: int = 5) -> Iterator[np.ndarray]:
    """Each text's shingle hashes, in the order of the text."""
    for part in batches(texts):
        values, first = shingles(*word_hashes(texts[part]), size)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield values[a:b]
    release()


def in_repeated_runs(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether it is in a run of ``size`` words that its text has twice or more."""
    runs, first = shingles(words, bounds, size)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    keys = mix(runs + owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = (np.arange(len(keys)) - first[owner] + bounds[owner])[again]
    inside = np.zeros(len(words), bool)
    for k in range(size):
        inside[at + k] = True
    return inside
