"""Per-key numbering and running maxima split over blocks of rows equal a plain window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from accessflow.operators.ordered import number_within_key, running_max_within_key

BLOCK = "floor(t / 100)"


def rows(spark):
    rng = random.Random(3)
    # one hot key holding most rows, with a payload column that only one branch needs
    data = [("hot" if rng.random() < 0.7 else f"k{rng.randrange(20)}", rng.randrange(5000), i,
             rng.choice([None, rng.randrange(1000)]), f"p{i}") for i in range(200_000)]
    return spark.createDataFrame(data, "key string, t int, seq int, v int, payload string")


def test_numbering_matches_row_number(spark):
    df = rows(spark)
    order = [F.col("t"), F.col("seq")]
    got = number_within_key(df, "key", order, F.expr(BLOCK), "step")
    want = df.withColumn("step", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert sorted(map(tuple, got.select("key", "seq", "payload", "step").collect())) == \
        sorted(map(tuple, want.select("key", "seq", "payload", "step").collect()))


def test_running_max_matches_window(spark):
    df = rows(spark)
    order = [F.col("t"), F.col("seq")]
    value = F.when(F.col("v").isNotNull(), F.struct("t", "v"))
    got = running_max_within_key(df, "key", order, F.expr(BLOCK), value, "m")
    upto = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("m", F.max(value).over(upto))
    assert sorted(map(str, got.select("key", "seq", "payload", "m").collect())) == \
        sorted(map(str, want.select("key", "seq", "payload", "m").collect()))
