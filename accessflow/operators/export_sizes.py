"""How many rows each subject's export has, counted without building the export.

An export row is a profile row times a ride times the periods that hold the ride's
start times the stored rows of each period's car, where a missing partner counts as
one. So rides are counted per subject and start first, and the counts are multiplied.
Each role's rides are read once, and only their key, start and request time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.operators.export import attach_periods
from accessflow.sources.tables import BusinessTables

# Rows per profile row after each join, and those that have a request time.
COUNTS = ("after_rides", "after_periods", "after_cars", "sent")


def _profiles(subjects: DataFrame, pending: DataFrame, key: str) -> DataFrame:
    ids = pending.select(F.col("rowkey").alias(key))
    return (subjects.join(ids, key, "left_semi").groupBy(key)
            .agg(F.count(F.lit(1)).alias("profile_rows"), F.count("email").alias("addressed_rows")))


def _with_counts(profiles: DataFrame, counts: DataFrame, key: str, role: str) -> DataFrame:
    """A subject without rides has one row, of nulls."""
    known = [F.coalesce(name, F.lit(0 if name == "sent" else 1)).cast("bigint").alias(name) for name in COUNTS]
    return profiles.join(counts, key, "left").select(
        F.lit(role).alias("role"), F.col(key).alias("subject_id"), "profile_rows", "addressed_rows", *known)


def client_export_counts(t: BusinessTables, pending_clients: DataFrame) -> DataFrame:
    """``role, subject_id, profile_rows, addressed_rows`` and ``COUNTS`` of each pending client."""
    profiles = _profiles(t.client, pending_clients, "clientID")
    rides = F.count(F.lit(1))
    counts = (t.ride.join(profiles.select("clientID"), "clientID", "left_semi").groupBy("clientID")
              .agg(*[rides.alias(name) for name in COUNTS[:3]], F.count("send_request_time").alias("sent")))
    return _with_counts(profiles, counts, "clientID", "client")


def driver_export_counts(t: BusinessTables, pending_drivers: DataFrame) -> DataFrame:
    """Like ``client_export_counts``, for drivers with their periods and cars."""
    profiles = _profiles(t.driver, pending_drivers, "driverID")
    ids = profiles.select("driverID")
    starts = (t.ride.join(ids, "driverID", "left_semi").groupBy("driverID", "ride_start_time")
              .agg(F.count(F.lit(1)).alias("rides"), F.count("send_request_time").alias("sent")))
    periods = t.driver_cars_mapping.join(ids, "driverID", "left_semi")
    cars = t.cars.groupBy(F.col("carID").alias("car")).agg(F.count(F.lit(1)).alias("rows"))
    found = attach_periods(starts, periods, moments=t.ride).join(cars, F.col("carID") == F.col("car"), "left")
    car_rows = F.coalesce("rows", F.lit(1))
    # A start with several periods has several rows here; its rides count once.
    per_start = found.groupBy("driverID", "ride_start_time").agg(
        F.first("rides").alias("rides"), F.sum("rides").alias("periods"),
        F.sum(F.col("rides") * car_rows).alias("cars"), F.sum(F.col("sent") * car_rows).alias("sent"))
    counts = per_start.groupBy("driverID").agg(*[
        F.sum(part).alias(name) for part, name in zip(("rides", "periods", "cars", "sent"), COUNTS)])
    return _with_counts(profiles, counts, "driverID", "driver")
