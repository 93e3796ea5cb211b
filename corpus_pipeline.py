"""Prepare a document corpus for language-model training, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and gets all documents that the
stage before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm import jobs, near_duplicates, packing, quality_rules, toxicity
from accessflow.operators.intake import rows_where
from accessflow.session import write_and_reread


def set_apart(docs: DataFrame) -> DataFrame:
    """The rows with prefixed column names, which no column that an operator adds can have."""
    return docs.toDF(*[f"in_{name}" for name in docs.columns])


def set_back(docs: DataFrame) -> DataFrame:
    """Only the columns that were set apart, under their own names."""
    kept = [name for name in docs.columns if name.startswith("in_")]
    return docs.select(*[f"`{name}`" for name in kept]).toDF(*[name[3:] for name in kept])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the learned quality rules.

    Null and empty texts fail the base rules and go. Repeated rows and rows without
    an id are judged each by its text.
    """
    labels = jobs.read_table(spark, data_dir, "labels")
    rules = quality_rules.fit_rules(docs, labels)
    judged = quality_rules.judge_quality(set_apart(docs), rules, text="in_text")
    return set_back(rows_where(judged, F.col("kept")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity stays below the threshold.

    Null and empty texts count as clean. Repeated rows and rows without an id are
    judged each by its text.
    """
    model = toxicity.fit_toxicity(docs, jobs.read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(set_apart(docs), model, text="in_text", score="toxicity")
    return set_back(scored.where(F.col("toxicity") < jobs.TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the least id.

    Ids need not be there or differ: rows are grouped by their text alone. A row
    without an id stays if it has no near duplicate, or if none of them has an id and
    it comes first. Rows that repeat an id are near duplicates only if their texts are.
    """
    numbered = write_and_reread(
        set_apart(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicate_components(numbered, "row", "in_text").select(
        "row", "component_id")
    kept = (numbered.select("row", "in_doc_id").join(groups, "row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("in_doc_id").isNull(), "in_doc_id", "row")).alias("first"))
            .select("first.row"))
    return set_back(numbered.join(kept, "row", "left_semi"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every remaining document its place in a training sequence.

    A null text counts as empty and gives one end token. Repeated rows are placed each.
    """
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored for the next."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
