"""Verdicts on URLs: listed rules for hosts and paths, and rules mined from what those decide.

URLs that a listed rule covers are labelled examples.  FP-growth finds combinations of their
tokens (parts of the host, path segments, query names) that go with one verdict.  Each mined rule
is filed under its rarest token, so that a URL meets only rules that it shares that token with.
All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.llm.storage import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, A to Z lower-cased;
    empty for a null or a URL without it."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path from its slash on, without query and fragment; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (verdict, ``host/path``) rules that covers the host or a domain above it
    and starts the path, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: host parts, path segments (numbers as ``0``) and names in the query."""
    def named(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))

    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda x: F.regexp_extract(x, "^[^=]*", 0))
    segments = F.split(F.regexp_replace(path, "[0-9]+", "0"), "/")
    return F.array_distinct(F.concat(named("host:", F.split(host, r"\.")), named("path:", segments),
                                     named("query:", names)))


def mined_rules(examples: DataFrame, support: float, confidence: float) -> DataFrame:
    """Rules from examples with ``tokens`` and ``verdict``: ``key`` (the rarest token), ``needs``
    (all tokens), ``verdict``, ``confidence`` and ``support``."""
    rows = examples.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict")))
                           .alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(rows)
    single = model.freqItemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("token"), "freq")
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("needs"),
        F.substring(F.col("consequent")[0], 9, 1000).alias("verdict"), "confidence", "support")
    keyed = rules.withColumn("token", F.explode("needs")).join(single, "token").groupBy(
        "needs", "verdict", "confidence", "support").agg(F.min(F.struct("freq", "token")).alias("k"))
    return keyed.select(F.col("k.token").alias("key"), "needs", "verdict", "confidence", "support")


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]], support: float = 0.002,
           confidence: float = 0.8) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the listed rule, else null), ``verdict`` and
    ``mined`` (the tokens of the mined rule that decided, else null) for every page.

    A listed rule decides first, then the mined rule of the highest confidence, support and
    number of tokens; a page that meets none is allowed.  ``pages`` needs ``page_id`` (unique)
    and ``url``; other columns are ignored."""
    url = F.col("url")
    read = pages.select("page_id", url, host_of(url).alias("host"), path_of(url).alias("path"))
    read = saved(read.select(
        "page_id", "host", "path", listed_rule(F.col("host"), F.col("path"), rules).alias("listed"),
        url_tokens(url, F.col("host"), F.col("path")).alias("tokens")), "urls")
    examples = read.where("listed is not null").select("tokens", "listed.verdict")
    mined = saved(mined_rules(examples, support, confidence), "mined-rules")
    open_ = read.where("listed is null").select("page_id", "tokens", F.explode("tokens").alias("key"))
    met = open_.join(mined, "key").where(F.size(F.array_except("needs", "tokens")) == 0)
    best = met.groupBy("page_id").agg(F.max(F.struct(
        "confidence", "support", F.size("needs").alias("size"), "needs", "verdict")).alias("best"))
    return read.join(best, "page_id", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "best.verdict", F.lit("allow")).alias("verdict"),
        F.col("best.needs").alias("mined"))
