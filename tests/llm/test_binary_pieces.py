"""Pieces of power-of-two lengths against whole texts encoded by the tokenizer itself."""

from __future__ import annotations

import zlib
from array import array

import pytest

from lakehold.llm import binary_pieces
from lakehold.llm.tokens import PieceEncoder, tokenizer_file


def test_lengths():
    assert binary_pieces.binary_lengths(13, 4) == [4, 4, 4, 1]
    assert binary_pieces.binary_lengths(7, 8) == [4, 2, 1]
    assert binary_pieces.binary_lengths(8, 8) == [8]


def test_pieces_rebuild_the_documents(spark, docs, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = binary_pieces.decompose(docs.unionByName(docs.where("doc_id = 3")), path, 64).collect()
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    by_number = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert by_number == sorted(by_number, reverse=True)  # buckets are ranges of numbers
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        lengths = binary_pieces.binary_lengths(len(ids), 64)
        starts = [sum(lengths[:i]) for i in range(len(lengths))]
        expected = [(s, n, zlib.crc32(array("I", ids[s:s + n]).tobytes()), len(ids), 0)
                    for s, n in zip(starts, lengths, strict=True)]
        got = [(r.start, r.length, r.ids_crc32, r.doc_tokens, r.offset) for r in rows
               if r.doc_id == doc_id]
        assert sorted(got) == sorted(expected * (2 if doc_id == 3 else 1))


def test_no_documents_and_odd_lengths(no_docs, tokenizer_dir):
    path = tokenizer_file("word_bpe_49k.json")
    assert binary_pieces.decompose(no_docs, path).isEmpty()
    with pytest.raises(ValueError):
        binary_pieces.decompose(no_docs, path, 100)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered", [40, 800_000])
def test_pieces_in_memory_give_the_ids_of_whole_texts(texts, tokenizer_dir, name, remembered):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    odd = ["a,b", "x's 's 't,", "it's, 'salut (eau) eau)", "Élan, ÉLAN élan. ß ÿ Ÿ ŸA", "a  b", "A-B |",
           "<|endoftext|> a <|startoftext|>b", "éa, á", "İx. ΣΣ"]  # made up
    whole = Tokenizer.from_file(path)
    encoder = PieceEncoder(path, remembered)
    for _ in range(2):
        for some in (list(texts.values())[:27] + odd, odd):
            expected = [array("I", whole.encode(t or "", add_special_tokens=False).ids).tobytes()
                        for t in some]
            assert encoder.encode(some) == expected
