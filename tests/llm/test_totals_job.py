"""The job that keeps token totals over several batches."""

from __future__ import annotations

from collections import Counter

from lakehold.llm import queries, token_counts
from lakehold.llm.tokens import tokenizer_file


def test_totals_after_all_batches(spark, docs, tokenizer_dir, scratch_dir, monkeypatch):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    commits, commit = [], token_counts.TokenTotals.commit

    def noted(self, batch, changes):
        commits.append((batch, commit(self, batch, changes)))
        return commits[-1][1]

    monkeypatch.setattr(token_counts.TokenTotals, "commit", noted)
    found = {(r.source, r.lang): (r.documents, r.tokens)
             for r in queries.token_totals(spark, str(scratch_dir)).collect()}
    number, tokens = Counter(), Counter()
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    for r in token_counts.counted(docs, ranks, "byte_bpe_50k").collect():
        number[r.source, r.lang] += 1
        tokens[r.source, r.lang] += r.tokens
    assert found == {k: (n, tokens[k]) for k, n in number.items()}
    assert ("deleted", False) in commits and ("revised", True) in commits
