"""Token ids of whole texts, remembering the ids of pieces that come again.

Both kinds of vocabulary that this module serves split a text at white space before they merge
characters, so a text's ids are the ids of its pieces in a row.  Encoding each distinct piece
once gives the same ids as encoding the text, several times faster.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np

from lakehold.llm.words import batches


#: Letters whose lower case and bytes are the same to every library, then marks that never join them.
_PLAIN = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,;:!?)|-]*)")
_JOINED = 1000


class PieceEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    ``remembered`` bounds the pieces held in memory.  When half of them are new, those not used
    since the last time are forgotten.  A vocabulary that keeps white space may join it with its
    neighbours, so it gets texts with other white space than single spaces and line feeds between
    words as they are.

    Most new pieces are a word with or without marks after it.  Such words are encoded many at a
    time by a copy of the tokenizer that splits at spaces only; tokens tell where a word ends (or
    begins, if the vocabulary keeps white space).
    """

    def __init__(self, path: str, remembered: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer, self._words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        suffix = self._tokenizer.model.end_of_word_suffix
        self._drops_space = bool(suffix)
        self._words.normalizer = normalizers.Sequence([])
        self._words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit() if suffix
            else pre_tokenizers.Split(" ", "merged_with_next"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self._edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edge[[i for t, i in vocabulary.items()
                    if (t.endswith(suffix) if suffix else t.startswith("\u0120"))]] = True
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._remembered = remembered

    def _keys(self, text: str) -> list[str] | None:
        """The words of a text as remembered: those after a space as they are, those after a line
        feed with it, and the first one after a carriage return.  None for a text to be encoded
        whole."""
        words = text.replace("\n", " ").split(" ")
        if self._drops_space:
            return words
        if words != text.split():
            return None
        if "\n" in text:
            words = text.replace("\n", " \n").split(" ")
        words[0] = "\r" + words[0]
        return words

    def _piece(self, key: str) -> str:
        if self._drops_space or key[0] == "\n":
            return key
        return key[1:] if key[0] == "\r" else " " + key

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for coded in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", coded.ids).tobytes()

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of plain letters, each after a space."""
        joined = [" " + " ".join(words[i:i + _JOINED]) for i in range(0, len(words), _JOINED)]
        for coded in self._words.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(coded.ids, "<u4")
            edges = np.flatnonzero(self._edge[ids]) * 4
            bounds = [0, *(edges + 4).tolist()] if self._drops_space \
                else [*edges.tolist(), 4 * len(ids)]
            data = ids.tobytes()
            yield from (data[a:b] for a, b in pairwise(bounds))

    def _learn(self, keys: set[str]) -> None:
        """Encode pieces that are not known yet; they are known from now on."""
        before, known = self._before, self._known
        known.update({k: before[k] for k in keys if k in before})
        words, tails, single, derived = set(), {"": b""}, [], []
        for key in keys.difference(known):
            plain = _PLAIN.fullmatch(key)
            if not plain:
                single.append(key)
                continue
            word, marks = plain.groups()
            if self._drops_space:
                word = word.lower()
            words.add(word)
            if word != key:
                derived.append((key, word, marks))
                tails[marks] = b""
        words = list(words.difference(known))
        known.update(zip(words, self._word_ids(words), strict=True))
        known.update(zip(single, self._ids([self._piece(k) for k in single]), strict=True))
        marks = [m for m in tails if m]
        tails.update(zip(marks, self._ids(marks), strict=True))
        known.update([(key, known[word] + tails[marks]) for key, word, marks in derived])
        if len(known) > self._remembered // 2:
            self._before, self._known = known, {}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for a null text."""
        texts, out = [t or "" for t in texts], []
        for part in batches(texts):
            known, keys = self._known, [self._keys(t) for t in texts[part]]
            if new := set().union(*filter(None, keys)).difference(known):
                self._learn(new)
            whole = self._ids([t for t, k in zip(texts[part], keys, strict=True) if k is None])
            # Learning may start to forget, but what this part needs is all in ``known``.
            out += [next(whole) if k is None else b"".join(map(known.__getitem__, k)) for k in keys]
        return out


@cache
def encoder(path: str) -> PieceEncoder:
    """The encoder of a file, kept by each Python process that uses it."""
    return PieceEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: How a rank file's texts are split before bytes are merged.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@cache
def rank_encoder(path: str):
    """The ``tiktoken`` encoding of a rank file: one base64 token and its id per line."""
    import base64

    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={})
