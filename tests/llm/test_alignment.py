"""Aligned tokens against a plain version that encodes whole texts and compares all byte ranges."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from lakehold.llm import alignment
from lakehold.llm.tokens import tokenizer_file

#: Made up: special tokens as text, odd white space, and characters that vocabularies change.
ODD = ["<|endoftext|> a <s> </s>", "a  b   c", " lead", "trail ", "trail \n\n", "a\n\n  b\n c", "\t\ta\t b",
       "a▁b", "　x  y", "a\x1c  b", "  ", "\n", "don't 'sit' 123,45", "\x00", "café ½ ﬁ"]


def plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    chars = alignment._byte_level_alphabet()
    groups, links = {}, {}
    for doc_id, text in texts.items():
        groups[doc_id], links[doc_id] = [], Counter()
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(chars[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        ends = [list(accumulate(map(len, parts))) for parts in (bytes_a, bytes_b)]
        last = (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            cut = ends[0].index(end, last[0]) + 1, ends[1].index(end, last[1]) + 1
            group = ids_a[last[0]:cut[0]], ids_b[last[1]:cut[1]]
            groups[doc_id].append(group)
            links[doc_id].update((x, y) for x in group[0] for y in group[1])
            last = cut
    counts = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return {d: (sum(len(g[0]) for g in groups[d]), sum(len(g[1]) for g in groups[d]), len(groups[d]),
                links[d].total(), sum(n for p, n in links[d].items() if counts[p] == most[p[0]]),
                sum(n * counts[p] for p, n in links[d].items()),
                hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y))
                                        for x, y in groups[d]).encode()).hexdigest()
                if groups[d] else "") for d in texts}


@pytest.mark.parametrize("most_sent", [1 << 20, 60, 0])
def test_alignment_equals_whole_texts(spark, texts, tokenizer_dir, monkeypatch, most_sent):
    monkeypatch.setattr(alignment, "MOST_SENT", most_sent)
    # The longest text of one letter makes a group of thousands of tokens slow to compare plainly.
    some = {d: t for d, t in texts.items() if d != 27} | dict(enumerate(ODD, 100))
    df = spark.createDataFrame([(d, t, 1) for d, t in some.items()], "doc_id long, text string, n_a long")
    got = alignment.aligned(df.repartition(3), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain(some)


def test_no_documents(no_docs, tokenizer_dir):
    assert alignment.aligned(no_docs, tokenizer_file("byte_bpe_50k.json"),
                             tokenizer_file("piece_bpe_32k.model")).isEmpty()


def test_common_ends():
    longer = [1, 2, 4, 5, 8, 9, 12, 13, 20, 21]
    assert list(alignment.common_ends([2, 3, 12, 21], longer)) == [(0, 1), (2, 6), (3, 9)]
    assert list(alignment.common_ends([30], longer)) == [] == list(alignment.common_ends([1], []))
