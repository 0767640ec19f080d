"""Bounded memory in Python workers, which Spark keeps for many tasks and stages."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(parts: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of record batches in slices that begin within ``most`` bytes of text each, so that
    only so much (or one longer text) is turned into Python strings at a time.

    When a task is through, its freed memory goes back to the system."""
    for part in parts:
        sizes = pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield part.slice(a, b - a)
    release()


def release() -> None:
    """Give memory that is free but still held by this process back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
