"""Small tables of documents with awkward rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string"


def prose(seed: int, words: int) -> str:
    """Random words with a line break now and then."""
    rng = random.Random(seed)
    out = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]
    return "".join(w + ("\n" if rng.random() < 0.05 else " ") for w in out)


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: prose, copies, nearly equal ones, empty, null, one word and very long ones."""
    found: dict[int, str | None] = {i: prose(i, 40 + 13 * i) for i in range(20)}
    found |= {20: None, 21: "", 22: " \n\t ", 23: "word", 24: found[3], 25: found[3],
              26: found[5].replace(found[5].split()[30], "changed"), 27: prose(99, 20000),
              28: "x" * 50000, 29: None, 30: "", 31: "É ß 漢字 \U0001f600 a\r\nb\x0bc\x85d",
              32: found[7] + found[8] + found[9]}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """``texts`` as a table with an extra column and nulls in all columns but the id."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"site{i % 3}",
             None if t is None else len(t), "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    import os

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return folder
