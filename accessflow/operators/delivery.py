"""Delivery operators: recipients, names, letters, bundles and completions.

A delivery is one (subject key, address) pair of an export with a non-null
address. Addresses compare as exact strings. Deliveries are kept per subject
and address, so two people sharing an address still get separate deliveries,
and a subject whose rows all lack an address gets none (its request stays open).

All of this is grouping and joining on the cluster; nothing is collected to the
Spark driver and the number of jobs does not grow with the number of recipients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions.letters import render_letter

DELIVERY_ID = "delivery_id"


def deliverable(export: DataFrame, address: str = "email") -> DataFrame:
    return export.where(F.col(address).isNotNull())


def recipients(export: DataFrame, key: str) -> DataFrame:
    """Distinct (key, email) pairs with an address."""
    return deliverable(export).select(key, "email").distinct()


def recipient_names(export: DataFrame, key: str) -> DataFrame:
    """The least (first_name, second_name) pair per recipient, nulls lowest.

    A deterministic choice among the recipient's rows; names are returned
    unchanged. ``min`` over a struct aggregates partially before the shuffle.
    """
    least = F.min(F.struct("first_name", "second_name")).alias("n")
    return (deliverable(export).groupBy(key, "email").agg(least)
            .select(key, "email", F.col("n.first_name").alias("first_name"),
                    F.col("n.second_name").alias("second_name")))


def recipient_letters(names: DataFrame, key: str) -> DataFrame:
    """One cover letter per recipient, addressed by first then second name."""
    return names.select(key, "email", "first_name", "second_name",
                        render_letter(F.col("first_name"), F.col("second_name")).alias("letter"))


def recipient_bundles(export: DataFrame, key: str, record_columns: Sequence[str],
                      name: str = "rides") -> DataFrame:
    """Each recipient's rows as one sorted array of structs, plus their number.

    The array of one recipient is a single value, held by one task; large
    deliveries should be written as flat rows (``delivery_id`` files) instead.
    """
    element = F.struct(*record_columns)
    return (deliverable(export).groupBy(key, "email")
            .agg(F.sort_array(F.collect_list(element)).alias(name),
                 F.count(F.lit(1)).alias("rows"))
            .select(key, "email", name, F.col("rows").cast("bigint").alias("rows")))


def with_delivery_id(export: DataFrame, key: str, address: str = "email") -> DataFrame:
    """Tag rows with a stable id of their (key, address) delivery."""
    return export.withColumn(
        DELIVERY_ID, F.sha2(F.concat_ws("\u0000", F.col(key), F.col(address)), 256))


def completion_markers(pending: DataFrame, export: DataFrame, key: str) -> DataFrame:
    """One marker per pending request whose subject has at least one delivery.

    Delivered keys are made distinct first (partially, before the shuffle), so
    a subject with a huge export sends one row per task to the join.
    """
    delivered = deliverable(export).select(F.col(key).alias("rowkey")).distinct()
    return (pending.join(delivered, "rowkey", "left_semi")
            .select("rowkey", F.lit("completed").alias("status")))
