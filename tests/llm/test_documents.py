"""Operators on documents against plain versions, over awkward rows and empty tables."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakehold.llm import (
    containment,
    dart_minhash,
    host_rules,
    line_quality,
    packing,
    personal_data,
    range_coder,
    recurrent_lm,
    token_counts,
)
from lakehold.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall(text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def token_ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("values", [
    [0], [5, 5, 5], list(range(300)), [7] * 9000,
    np.random.default_rng(1).integers(0, 50, 20000).tolist()])
def test_range_coder_round_trip(values):
    ids = np.array(values)
    blocks = range_coder.encode_blocks(ids, int(ids.max()) + 1)
    assert (range_coder.decode_blocks(blocks, len(ids), int(ids.max()) + 1) == ids).all()


def test_coded_files(spark, docs, texts, tokenizer_dir, scratch_dir):
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    range_coder.write_ids(docs, f"{scratch_dir}/ids", path, 2)
    rows = {r.doc_id: r for r in range_coder.read_ids(spark, f"{scratch_dir}/ids").collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = np.frombuffer(rows[doc_id].ids, "<u4").tolist()
        assert ids == [*token_ids(path, texts[doc_id]), 2]
        assert rows[doc_id].start == start
        start += len(ids)


def test_no_documents_make_empty_files(spark, no_docs, tokenizer_dir, scratch_dir):
    range_coder.write_ids(no_docs, f"{scratch_dir}/ids",
                          tokenizer_file("word_bpe_49k.json", tokenizer_dir), 2)
    assert range_coder.read_ids(spark, f"{scratch_dir}/ids").count() == 0


def test_packing(docs, no_docs, texts, tokenizer_dir):
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.pack(docs, path, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in texts.items():
        ids, at = [*token_ids(path, text), 0], 0
        for k, p in enumerate(sorted(by_doc[doc_id], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (k, at) and (k == 0 or p.length == 256)
            own = np.array(ids[at:at + p.length], "<u4").tobytes()
            assert p.ids_crc32 == zlib.crc32(own)
            at += p.length
        assert at == len(ids)
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in found])
        assert [p.offset for p in found] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(p.length for p in pieces)
    assert len(by_sequence) <= math.ceil(total / 256) + 1
    assert packing.pack(no_docs, path).count() == 0


def test_fit_places_everything_once():
    counts = {5: 1000, 3: 7, 8: 40, 2: 1, 10: 3}
    filled, seen = defaultdict(list), Counter()
    plan = sorted(packing.fit(counts, 10))
    for (length, rank, sequence, offset), after in zip(plan, [*plan[1:], (None, 0, 0, 0)],
                                                       strict=True):
        stop = after[1] if after[0] == length else counts[length]
        seen[length] += stop - rank
        for k in range(stop - rank):
            filled[sequence + k] += range(offset, offset + length)
    assert seen == counts
    assert all(sorted(places) == list(range(len(places))) for places in filled.values())
    assert max(map(len, filled.values())) <= 10


def test_near_duplicates(docs, no_docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for a in texts:
        for b in texts:
            same = texts[a] is not None and texts[a] == texts[b]
            both = len(sets[a] & sets[b])
            close = both and both >= 0.8 * len(sets[a] | sets[b])
            if a < b and (same or close):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(docs).collect()}
    assert found == {i: top(i) for i in texts}
    assert dart_minhash.near_duplicates(no_docs).count() == 0


def test_texts_that_repeat_themselves_are_near_duplicates(spark):
    """A text and the same text several times over have nearly the same distinct shingles."""
    pages = [" ".join(f"page{i}word{k}" for k in range(200)) for i in range(12)]
    rows = [(100 * times + i, " ".join([page] * times))
            for i, page in enumerate(pages) for times in (1, 2, 4, 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(table).collect()}
    assert found == {doc_id: 100 + doc_id % 100 for doc_id, _ in rows}


def test_a_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51)], "a long, b long")
    found = {r.id: r.component for r in dart_minhash.components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_more_links_join_groups(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (3, 3), (4, 3)],
                                   "id long, component long")
    links = spark.createDataFrame([(2, 6), (6, 9), (7, 8)], "a long, b long")
    found = {r.id: r.component for r in dart_minhash._joined_groups(groups, links).collect()}
    assert found == {1: 1, 2: 1, 5: 1, 6: 1, 9: 1, 3: 3, 4: 3, 7: 7, 8: 7}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**63, 1000, np.uint64)
    b = np.append(a[:800], rng.integers(0, 2**63, 200, np.uint64))
    x, y = dart_minhash.signatures([a, b], 3000)
    assert abs((x == y).mean() - 800 / 1200) < 0.05


def test_contained_items(spark, docs, no_docs, texts):
    words = texts[27].split()
    items = [(0, " ".join(words[5000:5030])), (1, " ".join(words[100:160])), (2, None), (3, ""),
             (4, " ".join(WORD.findall(texts[9])[10:22])), (5, "not in any of the given texts"),
             (6, " ".join([*words[9000:9040], "other", "end"])), (7, "word")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i) for d, text in texts.items() for i, item in items
            if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    found = containment.contained_items(docs, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) >= 5
    assert containment.contained_items(no_docs, table).count() == 0
    assert containment.contained_items(docs, table.limit(0)).count() == 0


def test_rule_counts(docs, no_docs, texts):
    found = {r.doc_id: r for r in host_rules.judged(docs).collect()}
    for doc_id, text in texts.items():
        words, row = WORD.findall(text or ""), found[doc_id]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_repeat_words == len(inside)
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert host_rules.judged(no_docs).count() == 0


def test_a_bad_host_is_condemned_and_a_small_one_is_not(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(300)]
    rows += [(1000 + i, good, f"host{i % 30}") for i in range(600)]
    rows += [(5000, "short", "small"), (5001, good, "small")]
    found = {r.doc_id: r.kept for r in host_rules.judged(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not found[0] and found[5001] and not found[5000] and found[1000]


def test_recurrent_scores(docs, no_docs, texts):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*WORD.findall(lowered), "\n"]

    training = docs.where("doc_id % 3 <> 0")
    counts = Counter(w for i, t in texts.items() if i % 3 for w in words(t))
    total = sum(counts.values())
    for row in recurrent_lm.scored(docs, training).collect():
        own = words(texts[row.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert row.base_score == pytest.approx(base) and row.score < 0
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
    assert recurrent_lm.scored(no_docs, no_docs).count() == 0


def test_recurrent_model_learns_an_order(spark):
    """After "a" always comes "b" in these texts, which word counts alone don't know."""
    rows = [(i, " ".join(["a b"] * 50 + ["c"] * 50)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    row = recurrent_lm.scored(table.where("doc_id < 5"), table).first()
    assert row.score > 0.5 * row.base_score


def test_recurrent_model_knows_most_words(spark):
    """Each of 600 words, all equally frequent, is always followed by the same other one."""
    rows = [(i, " ".join(f"w{(i * 7 + k) % 600}" for k in range(600))) for i in range(50)]
    counts = recurrent_lm.frequent(recurrent_lm.word_counts(
        spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(counts.own) == 601
    words, _ = recurrent_lm.text_words([rows[0][1]])
    assert len(set(recurrent_lm.own_ids(counts, words).tolist())) == 601


def test_recurrent_scores_hardly_depend_on_partitions(spark):
    rows = [(i, " ".join(["a b"] * 50 + ["c"] * 50)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = table.where("doc_id < 5")
    few, many = (recurrent_lm.scored(held_out, table.where("doc_id >= 5").repartition(n)).first()
                 for n in (1, 60))
    assert many.score == pytest.approx(few.score, rel=0.1) and many.score > 0.5 * many.base_score


def test_recurrent_gradient():
    rng = np.random.default_rng(5)
    counts = recurrent_lm.Counts(100, 3, np.array([1, 5, 9], np.uint64), np.array([20, 50, 30]),
                                 np.array([1, 5, 9], np.uint64))
    w = {k: v.astype(float) for k, v in recurrent_lm.initial(counts).items()}
    follow = rng.integers(0, 257, (6, 4))
    last = np.vstack([np.full((1, 4), 257), follow[:-1]])
    state = np.zeros((4, recurrent_lm.HIDDEN))

    def likelihood():
        _, _, states = recurrent_lm._forward(w, last, state)
        return recurrent_lm._outputs(w, np.stack(states).reshape(24, -1), follow.ravel(), None)[0].sum()

    learned, _, _ = recurrent_lm._gradient(w, follow, last, state)
    for name in w:
        at = np.unravel_index(np.abs(learned[name]).argmax(), w[name].shape)
        w[name][at] += 1e-5
        up = likelihood()
        w[name][at] -= 2e-5
        slope = (up - likelihood()) / 2e-5
        w[name][at] += 1e-5
        assert learned[name][at] == pytest.approx(slope, rel=1e-2)


def test_line_quality(spark, docs, no_docs):
    clean = [" ".join(f"word{(i * j) % 97}" for j in range(60)) for i in range(60)]
    noisy = ["\n".join(f"{w}### $$$" for w in c.split()) for c in clean]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(clean + noisy)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.train(labelled.where("doc_id % 2 = 0"))
    held = {r.doc_id: r for r in line_quality.scored(labelled.where("doc_id % 2 = 1"), model)
            .collect()}
    assert all(r.predicted == int(i < 60) for i, r in held.items())
    scores = line_quality.scored(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert line_quality.scored(no_docs, model).count() == 0
    assert line_quality.good(docs, model).columns == docs.columns
    assert line_quality.train(labelled.limit(0)).prior == 0.5


def test_marginals_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    score, steps = rng.normal(size=5), rng.normal(size=(2, 2))
    total = np.zeros(5)
    weight = 0.0
    for code in range(32):
        y = [(code >> k) & 1 for k in range(5)]
        value = math.exp(sum(s * a for s, a in zip(score, y, strict=True))
                         + sum(steps[a, b] for a, b in zip(y[:-1], y[1:], strict=True)))
        total += value * np.array(y)
        weight += value
    good, _, _ = line_quality.marginals(score, steps, np.array([0, 5]))
    assert good == pytest.approx(total / weight)


def test_personal_data(spark, docs, no_docs):
    """Addresses and numbers here are made up."""
    text = ("Write to ann.lee@mail.example.org or call +1 (974) 555-3436, at night (974) 555-3436. "
            "From 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111.")
    found = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("email", "ann.lee@mail.example.org"), ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (974) 555-3436")]
    more = [(100 + i, text) for i in range(20)] + [(200 + i, f"in {1900 + i} {i}5 of 1234567")
                                                   for i in range(60)]
    table = spark.createDataFrame(more, "doc_id long, text string")
    model = personal_data.train(table)
    row = personal_data.found_spans(table.where("doc_id = 100"), model).first()
    assert "(974) 555-3436" in {text[s.start:s.end] for s in row.spans} and len(row.base) == 4
    hidden = personal_data.masked(table.where("doc_id = 100"), model).first().text
    assert "ann.lee" not in hidden and "555-3436" not in hidden and hidden.startswith("Write to <email>")
    assert personal_data.masked(docs, model).where("text is null").count() == 2
    assert personal_data.found_spans(docs, personal_data.train(no_docs)).count() == docs.count()


def test_personal_data_without_a_certain_mention(spark):
    """Numbers here are made up."""
    rows = [(i, f"Call +1 (974) 555-{3000 + i} about 1234{5678 + i}") for i in range(60)]
    model = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    alone = spark.createDataFrame([
        (1, "Call (974) 555-3436 by day, (974) 555-3436 at night."),
        (2, "Order 4111 1111 1111 1112 of release 10.20.30.256")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.found_spans(alone, model).collect()}
    assert not found[1].base and not found[2].base
    assert [(s.kind, s.start) for s in found[1].spans] == [("phone", 5), ("phone", 28)]
    assert "card" not in {s.kind for s in found[2].spans}
    hidden = {r.doc_id: r.text for r in personal_data.masked(alone, model).collect()}
    assert hidden[1] == "Call <phone> by day, <phone> at night."


def test_token_totals(spark, docs, no_docs, tokenizer_dir, scratch_dir):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    totals = token_counts.TokenTotals(spark, f"{scratch_dir}/totals")
    assert totals.totals().count() == 0
    counted = token_counts.counted(docs, ranks, "v1")
    assert totals.commit("all", token_counts.inserts(counted))
    assert not totals.commit("all", token_counts.inserts(counted))
    totals.commit("gone", token_counts.deletes(counted.where("doc_id < 10")))
    newer = token_counts.counted(docs.where("doc_id = 27"), ranks, "v2")
    totals.commit("new-version", token_counts.revisions(counted.where("doc_id = 27"), newer))
    want = Counter()
    for r in counted.where("doc_id >= 10 and doc_id <> 27").unionByName(newer).collect():
        want[r.source, r.lang, r.version, "docs"] += 1
        want[r.source, r.lang, r.version, "tokens"] += r.tokens
    found = Counter()
    for r in totals.totals().collect():
        found[r.source, r.lang, r.version, "docs"] = r.documents
        found[r.source, r.lang, r.version, "tokens"] = r.tokens
    assert found == want
    totals.commit("none", token_counts.inserts(token_counts.counted(no_docs, ranks, "v1")))
    assert Counter(found) == want
