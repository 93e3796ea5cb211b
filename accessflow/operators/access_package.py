"""Everything held about a subject, as one table with one row per record.

Each kind of record is its own section and fills only its own columns. Sections are
put one below the other, never joined with each other, so a subject's rides do not
multiply their cars or requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.sources.tables import BusinessTables

PACKAGE_SCHEMA = (
    "role string, subject_id string, section string, first_name string, second_name string, email string, "
    "driver_licence_ISS string, driver_licence_EXP string, amount int, duration string, distance float, "
    "send_request_time string, ride_start_time string, carID string, belonging_from string, "
    "belonging_until string, registration_number string, type string, seats_number int, region string, "
    "colour string, country string, requested_at timestamp, requested_role string, status string, "
    "requestDateTime string")
_COLUMNS = [tuple(column.split()) for column in PACKAGE_SCHEMA.split(", ")]


def _section(rows: DataFrame, role: str, key: str, name: str) -> DataFrame:
    """Rows as a section: columns that the package has, in its order, the rest null."""
    given = {"role": F.lit(role), "subject_id": F.col(key), "section": F.lit(name)}
    return rows.select(*[given.get(column, F.col(column) if column in rows.columns else F.lit(None))
                         .cast(kind).alias(column) for column, kind in _COLUMNS])


def access_package(t: BusinessTables, pending: DataFrame, accepted: DataFrame) -> DataFrame:
    """Profile, rides, car periods, cars and requests of each pending subject (``PACKAGE_SCHEMA``).

    ``pending`` has one row per open request. Subjects unknown in their role's table get
    nothing. Repeated table rows are kept; a car is listed once per stored row, however
    often the driver held it.
    """
    requests = accepted.select(F.col("customerId").alias("id"), F.col("timestamp").alias("requested_at"),
                               F.col("role").alias("requested_role"), "status", "requestDateTime")
    sections = []
    for role, subjects, key in (("client", t.client, "clientID"), ("driver", t.driver, "driverID")):
        ids = (pending.where(F.col("role") == role).select(F.col("customerId").alias(key))
               .join(subjects, key, "left_semi"))
        held = {"profile": subjects, "ride": t.ride}
        if role == "driver":
            periods = t.driver_cars_mapping.join(ids, key, "left_semi")
            held["period"] = periods
            sections.append(_section(periods.select(key, "carID").distinct().join(t.cars, "carID"),
                                     role, key, "car"))
        held["request"] = requests.withColumnRenamed("id", key)
        sections += [_section(rows.join(ids, key, "left_semi"), role, key, name) for name, rows in held.items()]
    return reduce(DataFrame.unionByName, sections)
