"""Per-key running numbers and maxima that do not gather a key in one task.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one
task. When one key holds a large share of all rows (the corporate account sends
a large share of all requests) that task does most of the work alone.

Here each key is split into blocks by a value of the row itself, such as the
hour of an event, which must not decrease in the order asked for. Windows run
within a block, and a small table with one row per key and block carries the
count or maximum of all earlier blocks. Since the block depends on nothing but
the row, every branch of the plan agrees on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"


def hour_block(moment: Column) -> Column:
    """Whole hours since 1970, a block for rows ordered by ``moment`` first."""
    return F.floor(F.unix_micros(moment) / F.lit(3_600_000_000))


def _with_earlier(local: DataFrame, blocks: DataFrame, key: str, value: Column) -> DataFrame:
    """Join each row with ``value`` over the earlier blocks of its key, as ``_earlier``."""
    earlier = Window.partitionBy(key).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(F.col(key).alias("_key"), F.col(_BLOCK).alias("_at"),
                            value.over(earlier).alias("_earlier"))
    same = local[key].eqNullSafe(carried["_key"]) & local[_BLOCK].eqNullSafe(carried["_at"])
    return local.join(carried, same).drop("_key", "_at")


def number_within_key(df: DataFrame, key: str, order: Sequence[Column], block: Column,
                      name: str = "step") -> DataFrame:
    """Add ``name``: 1, 2, ... per ``key`` in ``order`` (which must be a total order)."""
    rows = df.withColumn(_BLOCK, block)
    local = rows.withColumn("_local", F.row_number().over(
        Window.partitionBy(key, _BLOCK).orderBy(*order)))
    blocks = rows.groupBy(key, _BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    return (_with_earlier(local, blocks, key, F.sum("_n"))
            .withColumn(name, (F.col("_local") + F.coalesce("_earlier", F.lit(0))).cast("int"))
            .drop("_local", "_earlier", _BLOCK))


def running_max_within_key(df: DataFrame, key: str, order: Sequence[Column], block: Column,
                           value: Column, name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the max of ``value`` over the key's rows up to this one, or before it.

    Nulls are ignored, as by ``max``; ``value`` may be a struct, so "the last
    message so far" is the max of a struct that starts with the order columns.
    """
    rows = df.withColumn(_BLOCK, block).withColumn("_v", value)
    upto = Window.partitionBy(key, _BLOCK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = rows.withColumn("_local", F.max("_v").over(upto))
    blocks = rows.groupBy(key, _BLOCK).agg(F.max("_v").alias("_top"))
    return (_with_earlier(local, blocks, key, F.max("_top"))
            .withColumn(name, F.greatest("_local", "_earlier"))
            .drop("_v", "_local", "_earlier", _BLOCK))
