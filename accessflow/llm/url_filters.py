"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule is a canonical host and path. It fits every URL on its host or a
subdomain of it whose path starts with the rule's path; the longest fitting rule
decides. Each URL has few possible rules (its host suffixes times the path
lengths that rules use). A blocked Bloom filter of the listed rules throws most
of those keys away; the rest meets the rules in an exact join, which removes the
filter's false positives. Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
KEYS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 17
WORDS = range(4)

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "rule_host string, rule_path string, action string")


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("rule_host", "rule_path"), F.lit(blocks)).cast("int")


def _bit(word: int) -> Column:
    """The bit that a key sets in one 64-bit word of its block."""
    place = F.shiftrightunsigned(F.xxhash64("rule_path", "rule_host"), 6 * word + 1)
    return F.call_function("shiftleft", F.lit(1).cast("long"),
                           place.bitwiseAND(F.lit(63)).cast("int"))


def bloom_blocks(rules: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the rules: one row of four words per used block."""
    return (rules.groupBy(_block(blocks).alias("block"))
            .agg(*[F.bit_or(_bit(i)).alias(f"word{i}") for i in WORDS]))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Return ``key, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``rule_host, rule_path, action`` with canonical (lower-case)
    hosts. ``verdict`` is the action of the longest fitting rule, else
    ``default``, since a URL on no list passes. Of equally long rules the one
    with the longer host wins, then ``block``. A null URL or one without
    ``://`` has an empty host and path and no rule. Repeated rows stay, other
    columns are dropped, an empty table gives an empty one.

    URLs are judged once per distinct host and path, so a page fetched a million
    times costs one lookup. The filter has at most ``MAX_BLOCKS`` rows (5 MB),
    however long the list is, which bounds what is broadcast; a longer list only
    lets more keys through to the exact join.
    """
    rules = rules.where(F.col("rule_host").isNotNull() & F.col("rule_path").isNotNull())
    size = rules.agg(F.count(F.lit(1)).alias("n"),
                     F.collect_set(F.length("rule_path")).alias("lengths")).first()
    blocks = min(MAX_BLOCKS, max(1, -(-size["n"] // KEYS_PER_BLOCK)))
    lengths = F.array(*[F.lit(n) for n in sorted(size["lengths"])]).cast("array<int>")

    places = pages.select(F.col(key), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keys = (places.where(F.col("host") != "").select("host", "path").distinct()
            .select("host", "path", F.explode(suffixes).alias("rule_host"))
            .select("host", "path", "rule_host", F.explode(lengths).alias("n"))
            .where(F.col("n") <= F.length("path"))
            .select("host", "path", "rule_host", F.expr("substring(path, 1, n)").alias("rule_path")))
    possible = (keys.withColumn("block", _block(blocks))
                .join(F.broadcast(bloom_blocks(rules, blocks)), "block"))
    for i in WORDS:
        possible = possible.where(F.col(f"word{i}").bitwiseAND(_bit(i)) != 0)
    best = F.max(F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"),
                          F.col("action") == "block",
                          F.concat("rule_host", "rule_path").alias("rule"), "action"))
    judged = (possible.select("host", "path", "rule_host", "rule_path")
              .join(rules, ["rule_host", "rule_path"])
              .groupBy("host", "path").agg(best.alias("best")))
    return (places.join(judged, ["host", "path"], "left")
            .select(key, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))
