"""Clean car ownership periods from records that repeat, overlap or run backwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), F.try_to_date(text, "yyyy-MM-dd"))


def readable_period() -> Column:
    """Whether a record's bounds are calendar dates; only the second may be missing."""
    until = F.col("belonging_until")
    return _day(F.col("belonging_from")).isNotNull() & (until.isNull() | _day(until).isNotNull())


def repaired_periods(mapping: DataFrame) -> DataFrame:
    """The longest unbroken stretches of days that each driver held each car.

    Both bounds are days held; reversed ones are swapped and a missing end means
    still held. Records that are not a ``readable_period`` add no days. Applied to
    its own result it changes nothing.
    """
    first = _day(F.col("belonging_from"))
    last = F.when(F.col("belonging_until").isNotNull(), _day(F.col("belonging_until")))
    # Days count from 1970; a period without an end gets no last day.
    bounds = mapping.where(readable_period()).select(
        "driverID", "carID", F.unix_date(F.least(first, last)).alias("first"),
        F.when(last.isNull(), F.lit(None)).otherwise(F.unix_date(F.greatest(first, last))).alias("last"),
    ).distinct()
    endless = F.lit(2_147_483_646)
    pair = Window.partitionBy("driverID", "carID").orderBy("first", "end")
    spans = bounds.withColumn("end", F.coalesce("last", endless))
    reached = F.max("end").over(pair.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    stretches = spans.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(pair))
    end = F.when(F.col("end") < endless, F.date_from_unix_date("end"))
    return (stretches.groupBy("driverID", "carID", "stretch").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .select("driverID", "carID",
                    F.date_format(F.date_from_unix_date("first"), "yyyy-MM-dd").alias("belonging_from"),
                    F.date_format(end, "yyyy-MM-dd").alias("belonging_until")))
