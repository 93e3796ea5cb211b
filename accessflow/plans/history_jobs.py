"""Jobs over the delivery log and the car ownership records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from accessflow.operators import delivery_history as dh
from accessflow.operators import ownership as ow
from accessflow.session import new_run_dir
from accessflow.sources.tables import BUSINESS_SCHEMAS, read_status_updates, read_table

# The retention check is made at this moment; folders are kept for this long.
RETENTION_AS_OF = "2025-01-01 00:00:00"
RETENTION_DAYS = 90


def delivery_retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery folders that may be removed: past their retention and completed throughout."""
    return dh.expired_folders(read_table(spark, data_dir, "delivery_log"), read_status_updates(spark, data_dir),
                              RETENTION_AS_OF, RETENTION_DAYS)


def delivery_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests completed without a delivery, delivered by several runs, or never completed."""
    return dh.delivery_incidents(read_table(spark, data_dir, "delivery_log"), read_status_updates(spark, data_dir))


def car_period_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean ownership periods, and the unreadable records to a table of their own."""
    mapping = read_table(spark, data_dir, "driver_cars_mapping")
    run_dir = new_run_dir(spark, "ownership")
    periods, unreadable = os.path.join(run_dir, "periods"), os.path.join(run_dir, "unreadable")
    mapping.where(~ow.readable_period()).write.parquet(unreadable)
    ow.repaired_periods(mapping).write.parquet(periods)
    return (spark.read.schema(BUSINESS_SCHEMAS["driver_cars_mapping"]).parquet(periods)
            .select("driverID", "carID", "belonging_from", "belonging_until"))
