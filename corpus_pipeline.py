"""From raw documents to packed training sequences, in stages that are written one by one.

Each stage takes the session, the documents that the stage before it kept, and the data folder with
the ``labels`` and ``benchmark`` tables.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehold.llm import containment, dart_minhash, line_quality, packing, personal_data
from lakehold.llm.storage import saved, table
from lakehold.llm.tokens import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines look bad to a model of the labelled ones."""
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = line_quality.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return line_quality.good(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of exact and near copies."""
    copies = dart_minhash.near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(saved(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = containment.contained_items(docs, table(spark, folder, "benchmark"))
    leaks = saved(found.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.masked(docs, personal_data.train(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document's tokens a place in sequences of 2048."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark items", clean_documents),
    ("personal data", masked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's rows are written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
