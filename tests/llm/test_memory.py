"""Slices of record batches."""

import pyarrow as pa

from lakehold.llm.memory import text_slices


def test_slices_keep_all_rows_in_order():
    texts = ["ab", None, "", "x" * 50, "cd", "ef", "gh", None]
    part = pa.RecordBatch.from_pydict({"text": texts, "n": list(range(8))})
    slices = list(text_slices(iter([part, part.slice(0, 0)]), 4))
    assert pa.Table.from_batches(slices).to_pydict() == part.to_pydict()
    assert [s["n"].to_pylist() for s in slices] == [[0, 1, 2, 3], [4, 5], [6, 7], []]
