"""Join subjects to their rides so that the rows of one subject end up in one task.

A delivery needs each subject's rows together. When the join itself leaves them so,
the joined rows, which are many and wide, need not be shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 8
MOST_BITS = 1 << 26
WORD_BITS = 6
WORD = 1 << WORD_BITS


def likely_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in ``keys``, and a small share of the others.

    Each key marks one bit of a table that is small enough to broadcast. Rows of other
    keys mostly meet an unmarked bit, so they are dropped before a join shuffles them.
    ``keys`` should be stored, since it is read twice. A null key matches nothing.
    """
    bits = max(WORD, min(MOST_BITS, 1 << (BITS_PER_KEY * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    marks = (keys.where(F.col(key).isNotNull()).select(place.alias("_place"))
             .groupBy(F.shiftright("_place", WORD_BITS).alias("_word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast(_place % {WORD} AS INT)))").alias("_marks")))
    found = (F.shiftright(place, WORD_BITS) == F.col("_word")) & (F.getbit("_marks", place % WORD) == 1)
    return rows.where(F.col(key).isNotNull()).join(F.broadcast(marks), found, "left_semi")


def keys_above(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Keys that more than ``most`` rows have."""
    return rows.groupBy(key).count().where(F.col("count") > most).select(key)


def gather_many(subjects: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``subjects LEFT JOIN facts USING (key)`` with all rows of a key in one task.

    Only for keys with a moderate number of facts; ``attach_many`` splits larger ones.
    """
    return subjects.repartition(key).join(facts, key, "left")


def gather_periods(rows: DataFrame, periods: DataFrame, key: str, moment: str) -> DataFrame:
    """Left join rows to the periods that contain ``moment``, compared as strings.

    Same rows as ``attach_periods``. Each row meets all periods of its key, so the rows
    stay where they are; keys with very many periods are better joined by month.
    """
    taken = [c for c in periods.columns if c != key]
    p = periods.select(F.col(key).alias("_p_key"), *[F.col(c).alias(f"_p_{c}") for c in taken])
    during = (F.col("_p_belonging_from") <= F.col(moment)) & (F.col(moment) <= F.col("_p_belonging_until"))
    return rows.join(p, (F.col(key) == F.col("_p_key")) & during, "left").select(
        *rows.columns, *[F.col(f"_p_{c}").alias(c) for c in taken])
