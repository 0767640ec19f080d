"""Committed batches of token counts stay in force when they are merged."""

from __future__ import annotations

import pytest

from lakehold.llm.token_counts import TokenTotals

CHANGES = "source string, lang string, version string, documents int, tokens int"


def test_merged_batches(spark, scratch_dir, monkeypatch):
    totals = TokenTotals(spark, f"{scratch_dir}/totals")
    totals.merge()

    def commit(name, *rows):
        return totals.commit(name, spark.createDataFrame(rows, CHANGES))

    def now():
        return {tuple(r) for r in totals.totals().collect()}

    assert commit("a", ("web", None, "v1", 2, 10), ("books", "en", "v1", 1, 7))
    assert commit("b", ("books", "en", "v1", -1, -4)) and commit("c", ("web", None, "v1", 1, 5))
    want = {("web", None, "v1", 3, 15)}
    assert now() == want
    with monkeypatch.context() as stopped:  # ends after the sums are written, before they count
        stopped.setattr(TokenTotals, "_hadoop_path", lambda self, name, real=TokenTotals._hadoop_path:
                        real(self, name) if name == "*" else 1 / 0)
        for change in (totals.merge, lambda: commit("d", ("web", "en", "v1", 1, 1))):
            with pytest.raises(ZeroDivisionError):
                change()
    assert now() == want
    for _ in range(2):
        totals.merge()
        assert now() == want and len(totals.totals().inputFiles()) == 1
    assert not commit("a", ("web", None, "v1", 2, 10))  # still known by name
    # A group without documents keeps what its tokens were off by.
    assert commit("d", ("books", "en", "v1", 1, 4))
    assert now() == want | {("books", "en", "v1", 1, 7)}
    totals.merge()
    assert now() == want | {("books", "en", "v1", 1, 7)}
