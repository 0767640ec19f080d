"""A filter of bounded size that tells tasks which rows may matter, before anything is shuffled."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_BITS, _PROBES = 28, (0, 18, 36)


@dataclass(frozen=True)
class IdFilter:
    """A Bloom filter of well-mixed 64-bit numbers; at most 32 MB, however many there are."""

    bits: int
    held: np.ndarray

    @classmethod
    def of(cls, numbers: DataFrame) -> IdFilter:
        """The filter of a table's only column.  Spark sets the bits; 64 at a time are collected."""
        numbers = numbers.toDF("number")
        n = numbers.count()
        bits = min(_MOST_BITS, max(16, int(np.ceil(np.log2(256 * n + 1)))))
        places = F.array(*[F.shiftrightunsigned("number", p).bitwiseAND((1 << bits) - 1)
                           for p in _PROBES])
        place = F.col("place")
        words = numbers.select(F.explode(places).alias("place")).select(
            F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit")) \
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("held"))
        found = words.toArrow()
        held = np.zeros(1 << (bits - 6), np.uint64)
        held[found["word"].to_numpy()] = found["held"].to_numpy().view(np.uint64)
        return cls(bits, held)

    def has(self, numbers: np.ndarray) -> np.ndarray:
        """False where a number is surely not in the table; true where it is, and rarely else."""
        found = np.ones(len(numbers), bool)
        for p in _PROBES:
            place = (numbers >> np.uint64(p)) & np.uint64((1 << self.bits) - 1)
            found &= (self.held[(place >> np.uint64(6)).astype(np.int64)]
                      >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found
