"""Tuned plans for the stock exports, step by step.

Each function takes the business tables and the pending requests of one role
and returns a lazy DataFrame. The pending subjects are snapshotted first (their
written as a table whose size Spark knows, so it can choose the join).
Later tables are semi-joined to the subjects before they are joined, so only
the periods and cars of pending drivers enter the shuffle.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.operators import export as ex
from accessflow.operators import gather
from accessflow.operators.state import pending_requests, rename_key
from accessflow.session import write_and_reread
from accessflow.sources.tables import BusinessTables

CLIENT_SUBJECT_COLUMNS = ["clientID", "first_name", "second_name", "email"]
DRIVER_SUBJECT_COLUMNS = ["driverID", "first_name", "second_name", "email",
                          "driver_licence_ISS", "driver_licence_EXP"]
# Subjects with more rides or periods are split over tasks.
BUSY_RIDES = 100_000
BUSY_PERIODS = 1_000


def client_request_join(t: BusinessTables, pending_clients: DataFrame) -> DataFrame:
    return ex.subject_request_join(t.client, pending_clients, "clientID")


def driver_request_join(t: BusinessTables, pending_drivers: DataFrame) -> DataFrame:
    return ex.subject_request_join(t.driver, pending_drivers, "driverID")


def _snapshot_subjects(matched: DataFrame, columns: list[str]) -> DataFrame:
    return write_and_reread(matched.select(*columns), "subjects")


def client_subjects(t: BusinessTables, pending_clients: DataFrame) -> DataFrame:
    return _snapshot_subjects(client_request_join(t, pending_clients), CLIENT_SUBJECT_COLUMNS)


def client_export(t: BusinessTables, pending_clients: DataFrame) -> DataFrame:
    """All rides of each pending client, one flat row per ride (9 columns)."""
    subjects = client_subjects(t, pending_clients)
    rides = t.ride.select("clientID", *ex.RIDE_COLUMNS)
    return ex.attach_many(subjects, rides, "clientID")


def driver_subjects(t: BusinessTables, pending_drivers: DataFrame) -> DataFrame:
    return _snapshot_subjects(driver_request_join(t, pending_drivers), DRIVER_SUBJECT_COLUMNS)


def addressed_keys(t: BusinessTables, role: str) -> DataFrame:
    """Row keys of subjects that a delivery can reach, as ``rowkey``."""
    subjects, key = (t.client, "clientID") if role == "client" else (t.driver, "driverID")
    return subjects.where(F.col("email").isNotNull()).select(F.col(key).alias("rowkey"))


def subject_rides(t: BusinessTables, subjects: DataFrame) -> DataFrame:
    """Pending drivers with all their rides (11 columns)."""
    rides = t.ride.select("driverID", *ex.RIDE_COLUMNS)
    return ex.attach_many(subjects, rides, "driverID")


def _relevant_periods(t: BusinessTables, subjects: DataFrame) -> DataFrame:
    ids = subjects.select("driverID").distinct()
    return t.driver_cars_mapping.join(ids, "driverID", "left_semi")


def ride_periods(t: BusinessTables, subjects: DataFrame, compare: str = "string") -> DataFrame:
    """Pending drivers' rides with the ownership period held at ride start (14 columns)."""
    return ex.attach_periods(subject_rides(t, subjects), _relevant_periods(t, subjects),
                             compare=compare, moments=t.ride)


def driver_export(t: BusinessTables, pending_drivers: DataFrame, compare: str = "string") -> DataFrame:
    """All rides of each pending driver with period and car (21 columns).

    Cars join the periods, which are far fewer than the rides, so the rides are not
    shuffled once more by car.
    """
    return _driver_rows(t, driver_subjects(t, pending_drivers), compare)


def _periods_with_cars(t: BusinessTables, subjects: DataFrame) -> DataFrame:
    periods = _relevant_periods(t, subjects)
    cars = t.cars.join(periods.select("carID").distinct(), "carID", "left_semi")
    return ex.attach_cars(periods, cars)


def _driver_rows(t: BusinessTables, subjects: DataFrame, compare: str = "string") -> DataFrame:
    return ex.attach_periods(subject_rides(t, subjects), _periods_with_cars(t, subjects), compare=compare,
                             moments=t.ride, details=["cars_carID", *ex.CAR_COLUMNS])


def gathered_client_export(t: BusinessTables, pending_clients: DataFrame) -> DataFrame:
    """The rows of ``client_export``, those of each client together."""
    return gather_client_rows(t, client_subjects(t, pending_clients))


def gather_client_rows(t: BusinessTables, subjects: DataFrame) -> DataFrame:
    """Every row of the stored ``subjects`` with its rides, the rows of each client together."""
    rides = gather.likely_matches(t.ride.select("clientID", *ex.RIDE_COLUMNS), subjects, "clientID")
    busy = write_and_reread(gather.keys_above(rides, "clientID", BUSY_RIDES), "busy-clients")
    if busy.isEmpty():
        return gather.gather_many(subjects, rides, "clientID")
    usual, split = _without(subjects, busy, "clientID"), subjects.join(busy, "clientID", "left_semi")
    return gather.gather_many(usual, _without(rides, busy, "clientID"), "clientID").unionByName(
        _in_key_order(ex.attach_many(split, _stored_rides(t, busy, "clientID"), "clientID"), "clientID"))


def gathered_driver_export(t: BusinessTables, pending_drivers: DataFrame) -> DataFrame:
    """The rows of ``driver_export``, those of each driver together."""
    return gather_driver_rows(t, driver_subjects(t, pending_drivers))


def gather_driver_rows(t: BusinessTables, subjects: DataFrame) -> DataFrame:
    """Every row of the stored ``subjects`` with its rides, the rows of each driver together."""
    rides = gather.likely_matches(t.ride.select("driverID", *ex.RIDE_COLUMNS), subjects, "driverID")
    busy = write_and_reread(
        gather.keys_above(rides, "driverID", BUSY_RIDES)
        .union(gather.keys_above(_relevant_periods(t, subjects), "driverID", BUSY_PERIODS)).distinct(), "busy-drivers")
    some_busy = not busy.isEmpty()
    usual = _without(subjects, busy, "driverID") if some_busy else subjects
    if some_busy:
        rides = _without(rides, busy, "driverID")
    periods = _periods_with_cars(t, usual).select("driverID", *ex.PERIOD_COLUMNS, "cars_carID", *ex.CAR_COLUMNS)
    export = gather.gather_periods(gather.gather_many(usual, rides, "driverID"), periods, "driverID",
                                   "ride_start_time")
    if not some_busy:
        return export
    split = subjects.join(busy, "driverID", "left_semi")
    own_rides = replace(t, ride=_stored_rides(t, busy, "driverID"))
    return export.unionByName(_in_key_order(_driver_rows(own_rides, split), "driverID"))


def _stored_rides(t: BusinessTables, busy: DataFrame, key: str) -> DataFrame:
    """Rides of busy keys, stored because their joins read them up to three times."""
    rides = t.ride.select(key, *ex.RIDE_COLUMNS)
    return write_and_reread(rides.join(F.broadcast(busy), key, "left_semi"), "busy-rides")


def _without(rows: DataFrame, busy: DataFrame, key: str) -> DataFrame:
    """Rows of other keys; busy keys are few, as each has a great many rows."""
    return rows.join(F.broadcast(busy), key, "left_anti")


def _in_key_order(rows: DataFrame, key: str) -> DataFrame:
    """Rows of few large keys, each spread over consecutive partitions."""
    return rows.repartitionByRange(key, F.xxhash64(*rows.columns))


def driver_car_history(t: BusinessTables, pending_drivers: DataFrame) -> DataFrame:
    """Every ownership period of each pending driver with the car's details."""
    ids = driver_request_join(t, pending_drivers).select("driverID").distinct()
    periods = t.driver_cars_mapping.join(ids, "driverID", "left_semi")
    cars = t.cars.select(F.col("carID").alias("_car"), *ex.CAR_COLUMNS)
    return (periods.join(cars, F.col("carID") == F.col("_car"), "left")
            .select("driverID", "carID", "belonging_from", "belonging_until", *ex.CAR_COLUMNS))


def export_from_spec(spec: ex.ExportSpec, t: BusinessTables, state: DataFrame) -> DataFrame:
    """Run a whole export spec as written: filter, key rename, start table, join chain.

    The spec's request filter applies to the latest row per key; its subject
    table is matched on the renamed key; the start columns (``None`` for all)
    and every configured join follow in order.
    """
    pending = rename_key(pending_requests(state, spec.request_filter), spec.key)
    subjects = t.by_name()[spec.subject_table].alias(spec.subject_table)
    start = subjects.join(pending.select(spec.key, *ex.REQUEST_COLUMNS), spec.key, "inner")
    start = start.select(*(spec.subject_columns or
                           [spec.key, *[c for c in subjects.columns if c != spec.key],
                            *ex.REQUEST_COLUMNS]))
    return ex.run_join_chain(start, spec.subject_table, t.by_name(), spec.steps)
