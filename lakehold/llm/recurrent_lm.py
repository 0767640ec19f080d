"""Log-probability of whole documents by a gated recurrent language model.

Words are counted over all training documents.  The most frequent ones are the model's own; all
others form one more class, in which a word's share is that of its smoothed count.  The output
layer is a tree of four levels, with words of similar frequency side by side: each node gives the
probabilities of its branches, so a word takes four small choices instead of one among all words.
The tree grows with the vocabulary, up to ``MOST_FAN`` branches a node: 65,535 words, whose weights
take 17 MB, and four times that in a task that learns.

Training documents are read once, by truncated backpropagation, in ``ROUNDS`` parts.  Each part is
dealt out by its number of tokens, whatever files it comes from; its partitions start from the same
weights, and their average is where the next part starts.  Texts run side by side in lanes; a
lane's state is carried from one window to the next until its document ends, so a text is scored
from its first word to its end, however long it is.  Words are told apart by 64-bit hashes of their
bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.storage import saved
from lakehold.llm.words import batches, joined_bytes, span_hashes, word_spans
from lakehold.session import ship_package

HIDDEN, WINDOW, MOST_STRETCH = 16, 16, 64
DEPTH, LEAST_FAN, MOST_FAN = 4, 4, 16
SHORT_RUN = 8
ROUNDS, PARTITION_TOKENS, MOST_PARTITIONS = 6, 600_000, 64
_SLICE = 1 << 18
END = np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words with A to Z lower-cased, each text followed by ``END``, and the
    index of each text's first one."""
    data, begins = joined_bytes(texts)
    data = _LOWER[data]
    starts, ends = word_spans(data)
    bounds = np.searchsorted(starts, begins)
    return np.insert(span_hashes(data, starts, ends), bounds[1:], END), \
        bounds + np.arange(len(bounds))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n``: how often each word and the end occur in ``docs``."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].fillna("").tolist()
            found = [text_words(texts[piece])[0] for piece in batches(texts)]
            words, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]),
                                 return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(count, "word long, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def fan_of(distinct: int) -> int:
    """Branches of each node of the output tree for a vocabulary of ``distinct`` words."""
    return int(np.clip(np.ceil(distinct**(1 / DEPTH)), LEAST_FAN, MOST_FAN))


@dataclass(frozen=True)
class Counts:
    """Training tokens, distinct words, and the counts of the most frequent words by hash."""

    tokens: int
    distinct: int
    words: np.ndarray
    n: np.ndarray
    own: np.ndarray

    @property
    def fan(self) -> int:
        """The number of branches of each node of the output tree."""
        return fan_of(self.distinct)

    @property
    def size(self) -> int:
        """The number of the tree's leaves, one for each of the model's own words."""
        return self.fan**DEPTH

    def rank(self, words: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Each word's place in ``known`` (sorted), or -1."""
        if not len(known):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        return np.where(known[at] == words, at, -1)


def frequent(counts: DataFrame, most: int = 400_000) -> Counts:
    """Totals, and the counts of all words above a threshold that at most ``most`` words reach."""
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    levels = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fits = levels[levels["count"].cumsum() <= most]["n"]
    found = counts.where(F.col("n") >= int(fits.min() if len(fits) else 2**62)).toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    inner = np.flatnonzero(words != END)
    most_own = fan_of(total.v)**DEPTH - 1  # the end of a text is a member too
    own = words[inner[np.lexsort((words[inner], -n[inner]))][:most_own]]
    return Counts(total.n or 0, total.v, words, n, np.append(END, own))


def initial(counts: Counts) -> dict[str, np.ndarray]:
    """Small random weights, with output biases that give every word its frequency.

    ``tree0`` to ``tree3`` hold, for each node of a level, the weights and last the bias of its
    branches; the root has one more branch for all words that are not the model's own."""
    rng = np.random.default_rng(11)
    fan, size = counts.fan, counts.size
    seen = np.full(size, 0.5)
    at = counts.rank(counts.own, counts.words)
    seen[:len(at)] = np.where(at >= 0, counts.n[at] if len(counts.n) else 0, 0) + 0.5

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    w = {"input": draw(size + 2, 3 * HIDDEN), "carry": draw(HIDDEN, 3 * HIDDEN)}
    for level in range(DEPTH):
        n = seen.reshape(fan**level, fan, -1).sum(2)
        if not level:
            n = np.append(n, [[0.5 + max(0.0, counts.tokens - seen.sum())]], 1)
        w[f"tree{level}"] = draw(len(n), HIDDEN + 1, n.shape[1]) * 0.1
        w[f"tree{level}"][:, -1] = np.log(n / n.sum(1, keepdims=True))
    return w


def lanes_of(sizes: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """A lane and a place in it for each document, so that lanes end at about the same time and
    longer lanes come first."""
    lane, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_ = [(0, k) for k in range(min(lanes, len(sizes)))]
    for doc in np.argsort(-sizes, kind="stable"):
        length, k = open_[0]
        lane[doc], place[doc] = k, length
        heapq.heapreplace(open_, (length + int(sizes[doc]), k))
    rank = np.empty(len(open_), np.int64)
    rank[[k for _, k in sorted(open_, key=lambda x: (-x[0], x[1]))]] = np.arange(len(open_))
    return rank[lane], place


def _laid_out(ids: np.ndarray, first: np.ndarray, lanes: int, begin: int) -> tuple:
    """Next words and the words before them by time and lane, and each word's place there.  Free
    places hold -1; a document's first word follows the mark ``begin``."""
    sizes = np.diff(first)
    lane, place = lanes_of(sizes, lanes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    when = place[owner] + np.arange(len(ids)) - first[owner]
    steps = -(-(int(when.max()) + 1) // WINDOW) * WINDOW
    follow = np.full((steps, int(lane.max()) + 1), -1, np.int32)
    last = np.full(follow.shape, begin, np.int32)
    follow[when, lane[owner]] = ids
    later = when != place[owner]
    last[when[later], lane[owner][later]] = ids[np.flatnonzero(later) - 1]
    return follow, last, when, lane[owner]


def _forward(w: dict, last: np.ndarray, state: np.ndarray) -> tuple:
    """What backpropagation needs of each step of a window, and the states at its end and after
    each step.

    Inside, lanes are the last axis, so that each step works on long rows."""
    inputs = np.ascontiguousarray(w["input"].take(last, 0).transpose(0, 2, 1))
    inputs[:, :2 * HIDDEN] *= 0.5
    carry = np.ascontiguousarray(w["carry"].T)
    carry[:2 * HIDDEN] *= 0.5
    goes_on = (last != len(w["input"]) - 1).astype(state.dtype)
    begins = ~goes_on.all(1)
    h = np.empty((len(last) + 1, HIDDEN, last.shape[1]), state.dtype)
    h[0] = state.T
    carried, gates = np.empty_like(inputs), np.empty_like(inputs[:, HIDDEN:])
    new = np.empty_like(h[1:])
    for begin, on, x, old, c, g, n, after in zip(
            begins.tolist(), goes_on, inputs, h[:-1], carried, gates, new, h[1:], strict=True):
        if begin:
            old = old * on
        np.matmul(carry, old, out=c)
        # The logistic function of twice its argument.
        np.add(x[:2 * HIDDEN], c[:2 * HIDDEN], out=g)
        np.tanh(g, out=g)
        g += 1
        g *= 0.5
        np.multiply(g[HIDDEN:], c[2 * HIDDEN:], out=n)
        n += x[2 * HIDDEN:]
        np.tanh(n, out=n)
        np.subtract(n, old, out=after)
        after *= g[:HIDDEN]
        after += old
    return (h[:-1], gates, new, carried[:, 2 * HIDDEN:], goes_on), h[-1].T, \
        h[1:].transpose(0, 2, 1)


def _windows(follow: np.ndarray, window: int = WINDOW) -> Iterator[tuple[slice, int]]:
    """Times to take at once, and how many lanes still run then.  The fewer they are, the longer is
    the window, so that all windows have about the same number of words."""
    t = 0
    while t < len(follow):
        live = int((follow[t] >= 0).sum())
        size = window * min(max(follow.shape[1] // live, 1), MOST_STRETCH)
        yield slice(t, t + size), live
        t += size


def _runs(keys: np.ndarray) -> Iterator[tuple]:
    """Each of the sorted ``keys`` and its places: long runs one by one, short ones of about the
    same length together.

    The latter's places are filled up to a power of two, at least a pair, with the one after the
    last key."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    widths = np.maximum(np.frexp(sizes - 0.5)[1], 1)
    for width in range(1, SHORT_RUN.bit_length()):
        at, steps = widths == width, np.arange(1 << width)
        first = starts[at, None]
        yield keys[starts[at]], np.where(steps < sizes[at, None], first + steps, len(keys))
    at = sizes > SHORT_RUN
    for begin, size in zip(starts[at].tolist(), sizes[at].tolist(), strict=True):
        yield keys[begin], slice(begin, begin + size)


def _chances(x: np.ndarray, at: np.ndarray, learn: bool) -> np.ndarray:
    """Log-softmax of the rows of ``x`` at one place each; to ``learn``, ``x`` becomes its
    gradient."""
    flat, rows = np.ascontiguousarray(x.T), np.arange(len(x))
    flat -= flat.max(0)
    picked = flat[at, rows]
    np.exp(flat, out=flat)
    total = flat.sum(0)
    if learn:
        flat /= -total
        flat[at, rows] += 1
        x[:] = flat.T
    return picked - np.log(total)


def _outputs(w: dict, states: np.ndarray, follow: np.ndarray, learn: dict | None) -> tuple:
    """Natural log probability of each next word (of leaving the tree only, outside the model's own
    words), and with ``learn`` the gradient for the states and the nodes passed on each level,
    whose gradients are put there."""
    order = np.argsort(follow)
    words, fan = follow[order], w["tree1"].shape[2]
    x = np.ones((len(words) + 1, HIDDEN + 1), states.dtype)
    x[:-1, :-1] = states.take(order, 0)
    total, back, passed = np.zeros(len(words), x.dtype), np.zeros_like(x), {}
    for level in range(DEPTH):
        name, branch = f"tree{level}", words // fan**(DEPTH - 1 - level)
        tree, node = w[name], branch // fan if level else np.zeros_like(branch)
        chance, runs = np.zeros((len(words) + 1, tree.shape[2]), x.dtype), list(_runs(node))
        for nodes, places in runs:
            chance[places] = x[places] @ tree[nodes]
        total[:len(words)] += _chances(chance[:-1], branch - node * fan, learn is not None)
        if learn is not None:
            chance[-1] = 0
            for nodes, places in runs:
                pull = chance[places]
                learn[name][nodes] = x[places].swapaxes(-1, -2) @ pull
                back[places] += pull @ tree[nodes].swapaxes(-1, -2)
            passed[name] = node[np.diff(node, prepend=-1) > 0]
        if not level:
            words = words[:np.searchsorted(words, fan**DEPTH)]
    found, pulls = np.empty_like(total), np.empty_like(states)
    found[order], pulls[order] = total, back[:-1, :-1]
    return found, pulls, passed


def _gradient(w: dict, follow: np.ndarray, last: np.ndarray, state: np.ndarray,
              learn: dict | None = None) -> tuple:
    """Gradients of a window's log-likelihood by backpropagation to its start, the state at its
    end, and which rows of the weights have a gradient.

    With ``learn``, gradients are put there, and its other rows stay as they are."""
    (h, gates, new, carried, goes_on), after, states = _forward(w, last, state)
    learn = learn or {k: np.zeros_like(v) for k, v in w.items()}
    live = follow >= 0
    back = np.zeros(states.shape, state.dtype)
    _, back[live], touched = _outputs(w, states[live], follow[live], learn)
    flow = np.ascontiguousarray(back.transpose(0, 2, 1))
    h = h * goes_on[:, None]
    z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
    # How each step's sums change with its new state: update gate, reset gate, candidate.
    slope = np.empty((len(last), 3, *h.shape[1:]), state.dtype)
    slope[:, 2] = z * (1 - new * new)
    slope[:, 0] = (new - h) * z * (1 - z)
    slope[:, 1] = slope[:, 2] * carried * r * (1 - r)
    inputs = slope[:, 2].copy()
    slope[:, 2] *= r
    stay, pull = (1 - z) * goes_on[:, None], np.empty_like(slope)
    flat = pull.reshape(len(last), 3 * HIDDEN, -1)
    for t in range(len(last) - 1, -1, -1):
        np.multiply(slope[t], flow[t], out=pull[t])
        if t:
            more = w["carry"] @ flat[t]
            more *= goes_on[t]
            flow[t - 1] += more
            flow[t - 1] += flow[t] * stay[t]
    learn["carry"][:] = (h @ flat.transpose(0, 2, 1)).sum(0)
    np.multiply(inputs, flow, out=pull[:, 2])
    order = np.argsort(last, None)
    flat = np.append(flat.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN).take(order, 0),
                     np.zeros((1, 3 * HIDDEN), state.dtype), 0)
    words = last.ravel()[order]
    for word, places in _runs(words):
        learn["input"][word] = flat[places].sum(-2)
    touched |= {"input": words[np.diff(words, prepend=-1) > 0], "carry": np.arange(HIDDEN)}
    return learn, after, touched


class _Learner:
    """Adam's steps for the weights that a window touches.

    The branches of a node share the size of their steps, so that rare words are not pushed down
    each time that another one beside them comes."""

    def __init__(self, start: dict):
        self.w = {k: v.copy() for k, v in start.items()}
        self._gradient = {k: np.zeros_like(v) for k, v in start.items()}
        self._speed = {k: np.zeros_like(v) for k, v in start.items()}
        self._spread = {k: np.zeros((*v.shape[:-1], 1) if k.startswith("tree") else v.shape,
                                    v.dtype) for k, v in start.items()}
        self._step = 0

    def learn(self, follow: np.ndarray, last: np.ndarray, state: np.ndarray,
              rate: float) -> np.ndarray:
        """Learn from a window that begins with ``state``, and return the state at its end."""
        gradient, state, touched = _gradient(self.w, follow, last, state, self._gradient)
        self._step += 1
        count = max(int((follow >= 0).sum()), 1)
        rate /= 1 - 0.9**self._step
        for k, at in touched.items():
            g = gradient[k].take(at, 0)
            g /= count
            square = np.einsum("...i,...i->...", g, g)[..., None] / g.shape[-1] \
                if k.startswith("tree") else g * g
            square *= 0.01
            g *= 0.1
            speed, spread = self._speed[k].take(at, 0), self._spread[k].take(at, 0)
            speed *= 0.9
            speed += g
            spread *= 0.99
            spread += square
            self._speed[k][at], self._spread[k][at] = speed, spread
            speed *= rate / (np.sqrt(spread / (1 - 0.99**self._step)) + 1e-6)
            self.w[k][at] += speed
        return state


def _flat(w: dict) -> np.ndarray:
    return np.concatenate([v.ravel() for v in w.values()])


def train(docs: DataFrame, counts: Counts, lanes: int = 256, rate: float = 0.01) -> dict:
    """Weights learned from all ``docs``, each read once.  The changes that partitions make are
    averaged by their numbers of tokens, in Spark."""
    ship_package(docs.sparkSession)
    w = initial(counts)
    partitions = int(np.clip(round(counts.tokens / ROUNDS / PARTITION_TOKENS), 1, MOST_PARTITIONS))
    for turn in range(ROUNDS):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        change = _average_change(part.repartition(partitions), counts, w, lanes,
                                 rate * (1 - turn / ROUNDS))
        at = 0
        for k, v in w.items():
            w[k] = v + change[at:at + v.size].reshape(v.shape)
            at += v.size
    return w


def _average_change(docs: DataFrame, counts: Counts, start: dict, lanes: int,
                    rate: float) -> np.ndarray:
    """What the partitions of ``docs`` change in the weights ``start``, on average."""
    # Tasks need no counts of words, and the weights only until the average is there.
    counts = replace(counts, words=counts.words[:0], n=counts.n[:0])
    shared = docs.sparkSession.sparkContext.broadcast(start)

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = shared.value
        learner, tokens = _Learner(start), 0
        for part in parts:
            texts = part["text"].fillna("").tolist()
            for piece in batches(texts, 4 << 20):
                words, first = text_words(texts[piece])
                follow, last, _, _ = _laid_out(own_ids(counts, words), first, lanes,
                                               len(start["input"]) - 1)
                tokens += len(words)
                state = np.zeros((follow.shape[1], HIDDEN), np.float32)
                for t, n in _windows(follow):
                    state = learner.learn(follow[t, :n], last[t, :n], state[:n], rate)
        if tokens:
            change = (_flat(learner.w) - _flat(start)).astype(np.float16)
            for k in range(0, len(change), _SLICE):
                yield pd.DataFrame({"slice": [k], "tokens": [tokens],
                                    "change": [change[k:k + _SLICE].tobytes()]})

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.float16).astype(np.float32) * n
                    for c, n in zip(rows["change"], rows["tokens"], strict=True))
        mean = (total / rows["tokens"].sum()).astype(np.float32)
        return pd.DataFrame({"slice": rows["slice"][:1], "tokens": [rows["tokens"].sum()],
                             "change": [mean.tobytes()]})

    schema = "slice long, tokens long, change binary"
    try:
        found = docs.mapInPandas(learn, schema).groupBy("slice").applyInPandas(average, schema) \
            .toPandas().sort_values("slice")
    finally:
        shared.destroy()
    if found.empty:
        return np.zeros(sum(v.size for v in start.values()), np.float32)
    return np.concatenate([np.frombuffer(c, np.float32) for c in found["change"]])


def own_ids(counts: Counts, words: np.ndarray) -> np.ndarray:
    """The model's numbers of words; all that are not its own share the last one."""
    order = np.argsort(counts.own)
    at = counts.rank(words, counts.own[order])
    return np.where(at >= 0, order[at], counts.size)


def log_likelihoods(w: dict, ids: np.ndarray, first: np.ndarray, lanes: int = 512) -> np.ndarray:
    """log10 probability of each text's words and end, as far as the classes and the model's own
    words go."""
    follow, last, when, lane = _laid_out(ids, first, lanes, len(w["input"]) - 1)
    state = np.zeros((follow.shape[1], HIDDEN), np.float32)
    found = np.zeros(follow.shape, np.float32)
    # Nothing is learned between windows, so they may be longer here.
    for t, n in _windows(follow, 4 * WINDOW):
        here = follow[t, :n]
        _, state, states = _forward(w, last[t, :n], state[:n])
        live = here >= 0
        found[t, :n][live] = _outputs(w, states[live], here[live], None)[0]
    return np.add.reduceat(found[when, lane], first[:-1], dtype=float) / np.log(10)


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score all ``docs`` by a model of the ``training`` documents.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that training has),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (log10 probability by the recurrent model).  A null or empty text has just its end.
    Both tables need ``doc_id`` and ``text``; other columns are ignored."""
    ship_package(docs.sparkSession)
    stored = saved(word_counts(training), "word-counts")
    counts = frequent(stored)
    weights = train(training, counts)
    own_n = np.where((at := counts.rank(counts.own, counts.words)) >= 0,
                     counts.n[at] if len(counts.n) else 0, 0)
    rest = counts.tokens - own_n.sum() + 0.5 * (counts.distinct + 1 - (own_n > 0).sum())
    base = np.log10(counts.tokens + 0.5 * (counts.distinct + 1))

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].fillna("").tolist()
            for piece in batches(texts, 8 << 20):
                words, first = text_words(texts[piece])
                ids, at = own_ids(counts, words), counts.rank(words, counts.words)
                n = np.where(at >= 0, counts.n[at] if len(counts.n) else 0, 0)
                logs = np.where(at >= 0, np.log10(n + 0.5), 0.0)
                other = ids == counts.size
                add = lambda x: np.add.reduceat(x, first[:-1])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy()[piece], "n_tokens": np.diff(first),
                    "n_known": add((at >= 0).astype(np.int64)),
                    "base_score": add(logs - base),
                    "score": log_likelihoods(weights, ids, first)
                    + add(np.where(other, logs - np.log10(rest), 0.0)),
                    "rare": [w[a < 0].view(np.int64) for w, a in zip(
                        np.split(words, first[1:-1]), np.split(at, first[1:-1]), strict=True)]})

    found = saved(docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, "
               "rare array<long>"), "scores")
    rare = found.select("doc_id", F.explode("rare").alias("word")).join(stored, "word", "left") \
        .groupBy("doc_id").agg(F.count("n").alias("more"), F.sum(F.log10(
            F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return found.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("score") + logs).alias("score"))
