"""Token ids in compact files: adaptive context mixing and a range coder.

Ids are coded in blocks that start afresh and carry a checksum, so each can be read on its own.
Within a block, three models give every id a probability, and the id is coded by their weighted sum:
the id that followed the last two ids before (order 2), the id that followed the last one (order 1),
and how often each id has been seen (order 0).  Weights follow how much each model has added to the
probabilities of the ids so far in the block, apart for predictions that are new and those that
came true before.

The blocks of a segment are coded side by side, one array operation for all of them.  A segment
holds whole documents and the list of ids that they use, and is one row of the files, which Spark
writes and reads as Parquet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.llm.tokens import encoder
from lakehold.session import ship_package

BLOCK = 4096
SEGMENT = 512 * BLOCK
_CHUNK = 512
_SEEN = 48
_FULL = 1 << 10
_CREDIT = 64
_APART = 1 << 32
_CONTEXTS = (1 << 13) + (1 << 12)
_U = np.uint64
_LOW32 = _U(0xFFFFFFFF)


def _slots(before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the order-1 and order-2 contexts."""
    one = (last.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(20)
    two = (last.astype(np.uint32) * np.uint32(2246822519)
           ^ before.astype(np.uint32) * np.uint32(3266489917)) >> np.uint32(19)
    return one.astype(np.int64), two.astype(np.int64)


def _predicted(ids: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each context was followed by the last time, and 0 (never met), 1 (once, or by
    different ids) or 2 (twice by the same)."""
    lanes, size = ids.shape
    key = (slots + (np.arange(lanes) << 13)[:, None]).ravel()
    order = np.argsort(key, kind="stable")
    key, value = key[order], ids.ravel()[order]
    last, sure = np.full(len(key), -1), np.zeros(len(key), np.int64)
    same = key[1:] == key[:-1]
    last[1:][same] = value[:-1][same]
    sure[1:][same] = 1
    twice = same[1:] & same[:-1]
    sure[2:][twice & (value[1:-1] == value[:-2])] = 2
    out, state = np.empty_like(last), np.empty_like(sure)
    out[order], state[order] = last, sure
    return out.reshape(lanes, size), state.reshape(lanes, size)


def _shares(credit: np.ndarray) -> np.ndarray:
    """Weights of order 2, order 1 and order 0 in each of the nine states; they add up to _FULL."""
    credit = credit.copy()
    credit[:, :3, 0] = 0          # order 2 has no prediction
    credit[:, ::3, 1] = 0         # order 1 has none
    share = credit * (_FULL - 3) // credit.sum(2, keepdims=True)
    share[:, 3:, 0] += 1
    share[:, [1, 2, 4, 5, 7, 8], 1] += 1
    share[:, :, 2] = _FULL - share[:, :, 0] - share[:, :, 1]
    return share


def _credited(credit: np.ndarray, states: np.ndarray, parts: list[np.ndarray]) -> None:
    """Credit each model with its part of the probability that the coded ids had.

    ``states`` counts the states of all blocks through; ``parts`` are the models' parts."""
    whole = parts[0] + parts[1] + parts[2]
    for model, part in enumerate(parts):
        # Sums of whole numbers, so that writer and reader agree to the last bit.
        credit[:, :, model] += np.bincount(states, part * _CREDIT // whole, credit[:, :, 0].size) \
            .astype(np.int64).reshape(credit.shape[:2])


def _table(seen: np.ndarray) -> np.ndarray:
    """Cumulative order-0 weights of all ids, each one higher than it was seen times _SEEN.

    Rows begin at multiples of _APART, so that all of them can be searched as one."""
    table = np.empty((seen.shape[0], seen.shape[1] + 1), np.int64)
    table[:, 0] = np.arange(len(seen)) * _APART
    for row, counts in zip(table, seen, strict=True):
        np.multiply(counts, _SEEN, out=row[1:], dtype=row.dtype)
        row[1:] += 1
        np.cumsum(row, out=row)
    return table


def _chunks(longest: int) -> Iterator[tuple[int, int]]:
    """Stretches of a block between updates of its models: short ones first, to learn early."""
    begin, size = 0, _CHUNK >> 4
    while begin < longest:
        yield begin, min(begin + size, longest)
        begin, size = begin + size, min(max(begin, size), _CHUNK)


class _Writer:
    """Range coders side by side: 64-bit states that put out 32 bits at a time."""

    def __init__(self, lanes: int, size: int):
        self.low, self.range = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
        self.out, self.at = np.zeros((lanes, 2 * size + 4), np.uint32), np.zeros(lanes, np.int64)
        self.lane = np.arange(lanes)

    def put(self, start: np.ndarray, width: np.ndarray, total: np.ndarray | np.uint64) -> None:
        n = len(start)
        part = self.range[:n] // total
        low, span = self.low[:n] + part * start, part * width
        settled = (low ^ (low + span)) >> _U(32) == 0
        narrow = ~settled & (span <= _LOW32)
        full = settled | narrow
        if full.any():
            span = np.where(narrow, (~low + _U(1)) & _LOW32, span)
            self.out[self.lane[:n], self.at[:n]] = low >> _U(32)
            self.at[:n] += full
            low, span = np.where(full, low << _U(32), low), np.where(full, span << _U(32), span)
        self.low[:n], self.range[:n] = low, span

    def finish(self) -> list[bytes]:
        for shift in (32, 0):
            self.out[self.lane, self.at] = (self.low >> _U(shift)) & _LOW32
            self.at += 1
        return [row[:n].astype("<u4").tobytes() for row, n in zip(self.out, self.at, strict=True)]


class _Reader:
    """The other side of ``_Writer``."""

    def __init__(self, blocks: list[bytes]):
        words = [np.frombuffer(b, "<u4") for b in blocks]
        self.words = np.zeros((len(words), max(map(len, words)) + 2), _U)
        for row, values in zip(self.words, words, strict=True):
            row[:len(values)] = values
        self.code = self.words[:, 0] << _U(32) | self.words[:, 1]
        self.at, self.lane = np.full(len(words), 2), np.arange(len(words))
        self.low, self.range = np.zeros(len(words), _U), np.full(len(words), 2**64 - 1, _U)

    def peek(self, n: int, total: np.ndarray | np.uint64) -> np.ndarray:
        self.part = self.range[:n] // total
        return np.minimum((self.code[:n] - self.low[:n]) // self.part, total - _U(1)) \
            .astype(np.int64)

    def take(self, start: np.ndarray, width: np.ndarray) -> None:
        n = len(start)
        low, span = self.low[:n] + self.part * start, self.part * width
        settled = (low ^ (low + span)) >> _U(32) == 0
        narrow = ~settled & (span <= _LOW32)
        full = settled | narrow
        if full.any():
            span = np.where(narrow, (~low + _U(1)) & _LOW32, span)
            next_ = self.words[self.lane[:n], self.at[:n]]
            self.code[:n] = np.where(full, self.code[:n] << _U(32) | next_, self.code[:n])
            self.at[:n] += full
            low, span = np.where(full, low << _U(32), low), np.where(full, span << _U(32), span)
        self.low[:n], self.range[:n] = low, span


def _sizes(n: int) -> np.ndarray:
    return np.diff(np.append(np.arange(0, n, BLOCK), n))


def encode_blocks(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Code ids below ``vocabulary`` in blocks of ``BLOCK``; only the last may be shorter."""
    if not len(ids):
        return []
    sizes = _sizes(len(ids))
    lanes, longest = len(sizes), int(sizes[0])
    x = np.zeros(lanes * longest, np.int64)
    x[:len(ids)] = ids
    x = x.reshape(lanes, longest)
    last, before = np.zeros_like(x), np.zeros_like(x)
    last[:, 1:], before[:, 2:] = x[:, :-1], x[:, :-2]
    one, two = _slots(before, last)
    (first, sure1), (second, sure2) = _predicted(x, one), _predicted(x, two)
    state = np.arange(lanes)[:, None] * 9 + sure2 * 3 + sure1
    seen, credit = np.zeros((lanes, vocabulary), np.uint16), np.full((lanes, 9, 3), _CREDIT)
    writer, lane = _Writer(lanes, longest), np.arange(lanes)[:, None]
    for begin, end in _chunks(longest):
        table, shares = _table(seen), _shares(credit).reshape(-1, 3)
        now, two_, one_, states = (v[:, begin:end] for v in (x, second, first, state))
        share2, share1, share0 = np.moveaxis(shares[states], 2, 0)
        all_, below = table[:, -1:] - lane * _APART, table[lane, now]
        parts = [all_ * share2 * (two_ == now), all_ * share1 * (one_ == now),
                 share0 * (table[lane, now + 1] - below)]
        below -= lane * _APART
        low = share0 * below + all_ * (share2 * (two_ < now) + share1 * (one_ < now))
        low, width = (np.ascontiguousarray(v.T).astype(_U) for v in (low, sum(parts)))
        total = (all_[:, 0] * _FULL).astype(_U)
        for t in range(end - begin):
            n = lanes if begin + t < sizes[-1] else lanes - 1
            writer.put(low[t, :n], width[t, :n], total[:n])
        np.add.at(seen.reshape(-1), (lane * vocabulary + now).ravel(), 1)
        _credited(credit, states.ravel(), [part.ravel() for part in parts])
    return writer.finish()


def decode_blocks(blocks: list[bytes], n_ids: int, vocabulary: int) -> np.ndarray:
    """The ids that ``encode_blocks`` coded."""
    if not n_ids:
        return np.zeros(0, np.int64)
    sizes = _sizes(n_ids)
    lanes, longest = len(sizes), int(sizes[0])
    x = np.zeros((longest, lanes), np.int64)
    seen, credit = np.zeros((lanes, vocabulary), np.uint16), np.full((lanes, 9, 3), _CREDIT)
    # What followed each order-2 and order-1 context of each block, and how sure that is.
    follows, sure = np.full(lanes * _CONTEXTS, -1), np.zeros(lanes * _CONTEXTS, np.int64)
    reader, lane = _Reader(blocks), np.arange(lanes)
    far = lane * _APART
    last = before = np.zeros(lanes, np.int64)
    for begin, end in _chunks(longest):
        table, shares = _table(seen), _shares(credit).reshape(-1, 3)
        row, all_, table = lane * table.shape[1], table[:, -1] - far, table.reshape(-1)
        total = (all_ * _FULL).astype(_U)
        states = np.zeros((end - begin, lanes), np.int64)
        parts = np.ones((3, end - begin, lanes), np.int64)
        for t in range(begin, end):
            n = lanes if t < sizes[-1] else lanes - 1
            one, two = _slots(before[:n], last[:n])
            slots = np.stack([two, one + (1 << 13)]) + lane[:n] * _CONTEXTS
            old, known = follows[slots], sure[slots]
            guess = np.maximum(old, 0)
            state = lane[:n] * 9 + known[0] * 3 + known[1]
            share = shares[state].T
            weight, share0 = share[:2] * all_[:n], share[2]
            at = reader.peek(n, total[:n])
            # Where the two guesses lie in the code range; one without a share does no harm.
            place = row[:n] + guess
            below = table[place]
            own = share0 * (table[place + 1] - below)
            start = share0 * (below - far[:n]) + weight[::-1] * (guess[::-1] < guess)
            same = guess[0] == guess[1]
            width = own + weight + weight[::-1] * same
            past = at >= start + width
            hit = (at >= start) & ~past
            found = np.where(hit[0], guess[0], guess[1])
            low, size, rest = (np.where(hit[0], v[0], v[1]) for v in (start, width, own))
            miss = np.flatnonzero(~(hit[0] | hit[1]))
            if len(miss):
                passed = (weight * past).sum(0)[miss]
                seek = (at[miss] - passed) // share0[miss] + far[miss]
                some = np.searchsorted(table, seek, side="right") - 1
                found[miss] = some - row[miss]
                below = table[some]
                low[miss] = share0[miss] * (below - far[miss]) + passed
                size[miss] = rest[miss] = share0[miss] * (table[some + 1] - below)
            reader.take(low.astype(_U), size.astype(_U))
            sure[slots] = 1 + ((old == found) & (old >= 0))
            follows[slots] = found
            x[t, :n], states[t - begin, :n] = found, state
            parts[:2, t - begin, :n], parts[2, t - begin, :n] = weight * (guess == found), rest
            before, last = last, np.append(found, np.zeros(lanes - n, np.int64))
        live = lane < np.where(np.arange(begin, end) < sizes[-1], lanes, lanes - 1)[:, None]
        np.add.at(seen.reshape(-1), (lane * vocabulary + x[begin:end])[live], 1)
        _credited(credit, states[live], list(parts[:, live]))
    return x.T.ravel()[:n_ids]


def _segments(parts: Iterator[pd.DataFrame], tokenizer: str, end_id: int) -> Iterator[tuple]:
    """Documents' numbers and ids, in groups of about ``SEGMENT`` ids."""
    end, held, size = np.array([end_id], "<u4").tobytes(), [], 0
    for part in parts:
        for begin in range(0, len(part), 256):
            some = part.iloc[begin:begin + 256]
            coded = encoder(tokenizer).encode(some["text"].fillna(""))
            for doc_id, ids in zip(some["doc_id"], coded, strict=True):
                if held and size + len(ids) // 4 + 1 > SEGMENT:
                    yield held
                    held, size = [], 0
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
    if held:
        yield held


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) in ascending order of ``doc_id``.

    Each document's ids are those of its whole text by the file ``tokenizer``, then ``end_id``; a
    null text is an empty one.  Other columns are ignored."""
    ship_package(docs.sparkSession)

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        for segment in _segments(parts, tokenizer, end_id):
            sizes = np.array([len(ids) // 4 for _, ids in segment], np.int64)
            ids = np.frombuffer(b"".join(ids for _, ids in segment), "<u4")
            used, ranks = np.unique(ids, return_inverse=True)
            blocks = encode_blocks(ranks, len(used))
            yield pd.DataFrame({
                "part": [part], "before": [before], "n_ids": [len(ids)],
                "doc_ids": [[d for d, _ in segment]], "sizes": [sizes.tolist()],
                "used_ids": [used.tolist()],
                "checksums": [[zlib.crc32(b) for b in blocks]], "blocks": [blocks]})
            before += len(ids)

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").mapInPandas(
        write, "part int, before long, n_ids long, doc_ids array<long>, sizes array<long>, "
               "used_ids array<long>, checksums array<long>, blocks array<binary>")
    rows.write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_ids`` wrote: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers).  A damaged block is an error that names its place."""
    ship_package(spark)

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                for k, (block, checksum) in enumerate(zip(row.blocks, row.checksums, strict=True)):
                    if zlib.crc32(block) != checksum:
                        raise ValueError(f"block {k} of part {row.part} at {row.before} is damaged")
                ranks = decode_blocks(list(row.blocks), row.n_ids, len(row.used_ids))
                ids = row.used_ids[ranks].astype("<u4")
                ends = np.cumsum(row.sizes)
                starts = ends - row.sizes
                for some in range(0, len(ends), 1000):
                    here = slice(some, some + 1000)
                    yield pd.DataFrame({
                        "part": row.part, "doc_id": row.doc_ids[here],
                        "start": row.before + starts[here],
                        "ids": [ids[a:b].tobytes()
                                for a, b in zip(starts[here], ends[here], strict=True)]})

    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return stored.mapInPandas(read, "part int, doc_id long, start long, ids binary").join(
        F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("earlier")).alias("start"), "ids")
