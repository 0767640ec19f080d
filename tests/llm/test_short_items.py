"""Benchmark items of a few words inside a long document."""

from __future__ import annotations

from lakehold.llm import containment


def test_short_items_are_found_in_a_long_text(spark):
    words = [f"word{i}" for i in range(4000)]
    items = [(i, " ".join(words[i * 10 + 3:i * 10 + 8 + i % 4])) for i in range(390)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    found = containment.contained_items(docs, spark.createDataFrame(
        items, "item_id long, text string")).collect()
    assert {r.item_id for r in found} == {i for i, _ in items}


def test_items_of_fewer_words_than_a_shingle(spark):
    texts = {1: "one two three four five six seven", 2: "two", 3: "Two one", 4: None, 5: "", 6: "two\tthree\n",
             7: "four three two", 8: "x " * 3000 + "two three " + "y " * 3000}
    items = {1: "two", 2: "two three", 3: " one  two\nthree four", 4: "", 5: None, 6: "three two", 7: "nine",
             8: "one two three four five"}
    table = spark.createDataFrame([*items.items(), (2, items[2])], "item_id long, text string")
    docs = spark.createDataFrame([*texts.items(), (2, texts[2])], "doc_id long, text string")
    want = {(d, i) for d, text in texts.items() for i, item in items.items() if item
            if f" {' '.join(item.split())} " in f" {' '.join((text or '').split())} "}
    found = containment.contained_items(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) >= 10
    assert {(r.shared, r.containment) for r in found} == {(1, 1.0)}
