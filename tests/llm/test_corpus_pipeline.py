"""Stages of the corpus preparation on odd rows: no id, repeated ids, clashing column names.

All texts are made up for these tests.
"""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    def text(topic):
        return " ".join(f"{topic}{i}" for i in range(40))

    rows = [(None, text("alone"), "a"), (None, text("pair"), "b"), (None, text("pair"), "b"),
            (None, text("mixed"), "c"), (5, text("mixed") + " end", "d"), (4, text("mixed"), "e"),
            (4, text("mixed"), "e"), (4, text("other"), "f"), (7, text("single"), "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["source"] for row in kept.collect()) == ["a", "b", "e", "f", "g"]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_low_quality, corpus_pipeline.drop_toxic,
                                   corpus_pipeline.drop_near_duplicates])
def test_stages_return_every_column_unchanged(spark, tmp_path, stage):
    """Also columns named like those that the operators work with."""
    schema = ("doc_id long, text string, stats string, base_failed string, kept string, toxicity string, "
              "row string, component_id string")
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good, "s", "b", "k", "t", "r", "c"), (2, None, None, None, None, None, None, None),
            (3, "", "s", "b", "k", "t", "r", "c"), (None, good[4:], "s3", "b3", "k3", "t3", "r3", "c3")]
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, schema)
    kept = stage(spark, docs, str(tmp_path))
    assert kept.schema.simpleString() == docs.schema.simpleString()
    found = {tuple(row) for row in kept.collect()}
    assert found <= set(rows) and rows[0] in found
    if stage is corpus_pipeline.drop_low_quality:
        assert found == {rows[0], rows[3]}
