"""Training-data jobs over a folder with one Parquet table per kind of record.

Each job takes ``(spark, data_dir)`` and returns one row per record of its whole
table. Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm import (byte_bpe, license_scans, line_dedup, near_duplicates, nearest, packing, phrases,
                            quality_rules, token_counts, toxicity, url_filters, warc)
from accessflow.session import work_dir, write_and_reread

TOXIC_FROM = toxicity.BORDER_SCORE
NEIGHBOURS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    work_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(key: str = "doc_id"):
    """A third of all documents, chosen by checksum, from which nothing is learned."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page may be used, with the rule that decides."""
    rules = url_filters.rule_table(spark, url_filters.RULES)
    return url_filters.judge_urls(read_table(spark, data_dir, "pages"), rules)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"),
                                      F.col("vec_id") % 100 == 0, NEIGHBOURS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    pieces = token_counts.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), pieces)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(documents, read_table(spark, data_dir, "labels"))
    return (quality_rules.judge_quality(documents, rules)
            .select("doc_id", *[F.col(f"stats.{name}").alias(name) for name in
                                ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    "base_failed", "kept"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or whose notice it holds."""
    return license_scans.scan_licenses(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles, then read every record back."""
    records = warc.with_revisits(read_table(spark, data_dir, "pages"))
    bundles = write_and_reread(warc.write_bundles(records), "warc")
    return warc.read_bundles(bundles, with_payload=False).drop("url")


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents"),
                               tokenizer_file("byte_bpe_50k.tiktoken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned without the held-out third."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels"), ~is_held_out())
    return (toxicity.score_toxicity(documents, model, score="score")
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicate_components(read_table(spark, data_dir, "documents"))


def repeated_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, with a digest of the rest."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))
