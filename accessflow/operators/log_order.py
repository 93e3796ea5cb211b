"""Order checks on the message log: records that arrive late within a partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block for the running maximum; a block is one window group.
OFFSET_BLOCK = 65_536


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose time is earlier than that of a lower offset in their partition.

    ``lag_seconds`` is the greatest earlier-offset time minus the record's own,
    in whole seconds rounded down. The running maximum over offsets is split in
    two: a maximum per block of ``block`` offsets (a small table, prefix-maxed
    per log partition) and a running maximum inside each block, so no window
    holds more than one block even when a log partition is huge.
    """
    r = records.select("topic", "partition", "offset", "timestamp").withColumn(
        "_blk", F.floor(F.col("offset") / F.lit(block)))
    per_block = r.groupBy("topic", "partition", "_blk").agg(F.max("timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_block.select("topic", "partition", "_blk",
                              F.max("_bmax").over(earlier_blocks).alias("_before_blk"))
    inside = Window.partitionBy("topic", "partition", "_blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    withmax = r.select("*", F.max("timestamp").over(inside).alias("_before_in")).join(
        prefix, ["topic", "partition", "_blk"])
    before = F.greatest(F.col("_before_blk"), F.col("_before_in"))
    lag = F.floor((F.unix_micros(before) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000))
    return (withmax.where(before > F.col("timestamp"))
            .select("topic", "partition", "offset", "timestamp", lag.cast("bigint").alias("lag_seconds")))
