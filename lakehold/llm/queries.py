"""Jobs over the tables of a data folder: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes the session and the folder, runs one operator over the whole table with its usual
settings, and returns one row per document, page, piece, pair or total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import (
    alignment,
    binary_pieces,
    containment,
    dart_minhash,
    host_rules,
    line_quality,
    packing,
    personal_data,
    range_coder,
    recurrent_lm,
    spelling,
    token_counts,
    url_rules,
)
from lakehold.llm.storage import saved, table
from lakehold.llm.tokens import tokenizer_file
from lakehold.session import new_run_dir

#: Verdicts for hosts and paths, with all subdomains; the longest that fits decides.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
             ("allow", "org/fr/")]


def _fold() -> Column:
    """One of five equal parts, by the document's id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def coded_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids in coded files, read them back, and return where each
    document's ids begin, how many there are and their checksum."""
    path = f"{new_run_dir(spark, 'ids')}/rows"
    range_coder.write_ids(table(spark, folder, "documents"), path,
                          tokenizer_file("word_bpe_49k.json"), end_id=2)
    return range_coder.read_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, given their own text and their host's record."""
    return host_rules.judged(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rules_failed", "host_failed")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model trained on four fifths of them."""
    docs = table(spark, folder, "documents")
    return recurrent_lm.scored(docs, docs.where(_fold() != 1)).select(
        "doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the listed rules or those mined from them."""
    return url_rules.judged(table(spark, folder, "pages"), URL_RULES)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has email addresses, IP addresses, card numbers or phone numbers."""
    docs = table(spark, folder, "documents")
    found = personal_data.found_spans(docs, personal_data.train(docs))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256)
                        .alias("base_sha256"), _listed("spans").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document's tokens in training sequences of 2048."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, by a model of the labelled ones in four fifths of the table."""
    docs = table(spark, folder, "documents")
    labelled = docs.select("doc_id", "text").where(_fold() != 0).join(
        table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    return line_quality.scored(docs, line_quality.train(labelled)).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", "predicted")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, to keep them out of training."""
    return containment.contained_items(table(spark, folder, "documents"),
                                       table(spark, folder, "benchmark"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of exact and near copies."""
    return dart_minhash.near_duplicates(table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept over several batches.

    A fifth of the documents comes in late, another is deleted and comes back, and a third one is
    first entered with rough counts and then revised; the deletion is sent twice, and batches are
    merged on the way.  The totals are those of all documents."""
    counts = saved(token_counts.counted(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), "byte_bpe_50k"), "token-counts")
    late, back, revised = (counts.where(_fold() == k) for k in range(3))
    rough = revised.withColumn("tokens", F.col("tokens") * 4)
    totals = token_counts.TokenTotals(spark, new_run_dir(spark, "token-totals"))
    totals.commit("first", token_counts.inserts(counts.where(_fold() > 2).unionByName(back)
                                                .unionByName(rough)))
    totals.commit("late", token_counts.inserts(late))
    for _ in range(2):
        totals.commit("deleted", token_counts.deletes(back))
    totals.merge()
    totals.commit("revised", token_counts.revisions(rough, revised))
    totals.commit("back", token_counts.inserts(back))
    return totals.totals()


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of each frequent word of the documents, some of which get typing errors."""
    words = spelling.vocabulary(table(spark, folder, "documents"), typo_rate=199)
    return spelling.variants(words).select("word", "form", "root", "n", "n_near", "form_n")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary match those of a word-piece one in each document."""
    return alignment.aligned(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                             tokenizer_file("piece_bpe_32k.model"))


def binary_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths up to 2048 that never cross documents."""
    return binary_pieces.decompose(table(spark, folder, "documents"),
                                   tokenizer_file("word_bpe_49k.json"))
