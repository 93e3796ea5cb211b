"""Checks of past deliveries against the completions written for them.

``deliveries`` has one row per delivery: ``folder, rowkey, written_at, bytes``.
Equal rows count once. Only status writes ``completed`` are completions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions.timecols import utc_instant
from accessflow.operators.ordered import hour_block, running_max_within_key


def expired_folders(deliveries: DataFrame, writes: DataFrame, as_of: str, keep_days: int) -> DataFrame:
    """Folders last written more than ``keep_days`` before ``as_of`` and completed throughout.

    A delivery is completed if its key has a completion at or after it, that is, if
    the key's latest completion is. One uncompleted delivery keeps its folder.
    """
    completed = (writes.where(F.col("status") == "completed").groupBy("rowkey")
                 .agg(F.max("written_at").alias("last_completion")))
    rows = deliveries.select("folder", "rowkey", "written_at", "bytes").distinct().join(completed, "rowkey", "left")
    done = F.coalesce(F.col("last_completion") >= F.col("written_at"), F.lit(False))
    limit = utc_instant(as_of) - F.make_dt_interval(F.lit(keep_days))
    return (rows.groupBy("folder")
            .agg(F.max("written_at").alias("last_written_at"), F.count(F.lit(1)).alias("deliveries"),
                 F.sum("bytes").alias("bytes"), F.bool_and(done).alias("done"))
            .where(F.col("done") & (F.col("last_written_at") < limit)).drop("done"))


def delivery_incidents(deliveries: DataFrame, writes: DataFrame) -> DataFrame:
    """Completions without a delivery or with several runs' deliveries, and deliveries never completed.

    A completion closes the deliveries of its key since the completion before it, a
    delivery of the same time included. That earlier completion is found block by
    block (see ``operators.ordered``), so no key's history is gathered in one task.
    """
    sent = deliveries.select("rowkey", F.col("written_at").alias("at"), F.lit(0).alias("kind"), "folder").distinct()
    closed = writes.where(F.col("status") == "completed").select(
        "rowkey", F.col("written_at").alias("at"), F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("folder")).distinct()
    completion = F.when(F.col("kind") == 1, F.col("at"))
    events = running_max_within_key(sent.unionByName(closed), "rowkey", [F.col("at"), F.col("kind"), F.col("folder")],
                                    hour_block(F.col("at")), completion, "before", inclusive=False)
    delivery = F.when(F.col("kind") == 0, F.col("at"))
    groups = events.groupBy("rowkey", "before").agg(
        F.sort_array(F.collect_set("folder")).alias("folders"), F.min(delivery).alias("first_delivery_at"),
        F.max(delivery).alias("last_delivery_at"), F.max(completion).alias("completed_at"))
    problem = (F.when(F.col("completed_at").isNull(), "not_completed")
               .when(F.size("folders") == 0, "not_delivered").when(F.size("folders") > 1, "repeated"))
    return groups.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "rowkey", "problem", "folders", "first_delivery_at", "last_delivery_at", "completed_at")
