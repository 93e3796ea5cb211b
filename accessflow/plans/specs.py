"""The stock export specs, as data.

A spec names the request filter, the subject key and table, and the ordered
left joins with their conditions and kept columns. ``run_join_chain`` runs any
spec as written; ``accessflow.plans.exports`` holds the tuned plans that return
the same rows for the three specs below.
"""

from __future__ import annotations

from accessflow.operators.export import ExportSpec, JoinStep

_CLIENT_COLUMNS = ("client.clientID", "client.first_name", "client.second_name", "client.email")
_DRIVER_COLUMNS = ("driver.driverID", "driver.first_name", "driver.second_name", "driver.email",
                   "driver.driver_licence_ISS", "driver.driver_licence_EXP")
_RIDE_COLUMNS = ("ride.amount", "ride.duration", "ride.distance", "ride.send_request_time",
                 "ride.ride_start_time")
_PERIOD_COLUMNS = ("driver_cars_mapping.carID", "driver_cars_mapping.belonging_from",
                   "driver_cars_mapping.belonging_until")

# All rides of each client with an open request.
CLIENT_SPEC = ExportSpec(
    role="client",
    key="clientID",
    subject_table="client",
    subject_columns=None,
    request_filter="status = 'new' and role = 'client'",
    steps=(
        JoinStep("ride", "ride.clientID = client.clientID", _CLIENT_COLUMNS + _RIDE_COLUMNS,
                 many=True),
    ),
)

# Ownership periods compared as plain strings: a ride on a period's last day
# does not match, because the longer timestamp string sorts after the date.
_STRING_PERIOD_CONDITION = (
    "driver_cars_mapping.driverID = driver.driverID and ride.ride_start_time "
    "between driver_cars_mapping.belonging_from and driver_cars_mapping.belonging_until")

# Ownership periods compared as calendar dates, so the last day matches too.
_DATE_PERIOD_CONDITION = (
    "driver_cars_mapping.driverID = driver.driverID and "
    "try_to_date(substring(ride.ride_start_time, 1, 10), 'yyyy-MM-dd') between "
    "try_to_date(driver_cars_mapping.belonging_from, 'yyyy-MM-dd') and "
    "try_to_date(driver_cars_mapping.belonging_until, 'yyyy-MM-dd')")


# The moment and bounds of the string comparison.
_RIDE_DURING_PERIOD = ("ride.ride_start_time", "driver_cars_mapping.belonging_from",
                       "driver_cars_mapping.belonging_until")


def _driver_spec(period_condition: str, during: tuple[str, str, str] | None) -> ExportSpec:
    return ExportSpec(
        role="driver",
        key="driverID",
        subject_table="driver",
        subject_columns=None,
        request_filter="status = 'new' and role = 'driver'",
        steps=(
            JoinStep("ride", "ride.driverID = driver.driverID", _DRIVER_COLUMNS + _RIDE_COLUMNS,
                     many=True),
            JoinStep("driver_cars_mapping", period_condition,
                     _DRIVER_COLUMNS + _RIDE_COLUMNS + _PERIOD_COLUMNS, during=during),
            JoinStep("cars", "driver_cars_mapping.carID = cars.carID", None),
        ),
    )


# All rides of each driver with an open request, with the car held at the start.
DRIVER_SPEC = _driver_spec(_STRING_PERIOD_CONDITION, _RIDE_DURING_PERIOD)
DRIVER_DATE_BOUNDS_SPEC = _driver_spec(_DATE_PERIOD_CONDITION, None)


def large_ride_steps(*kept: str) -> tuple[JoinStep, ...]:
    """Rides of 50 or more, the car that the driver held when each began, and its plate.

    ``kept`` are further client columns that the export keeps.
    """
    client = tuple(f"client.{name}" for name in ("clientID", "email", *kept))
    plain = ("clientID", "email", *kept, "amount", "ride_start_time")
    return (
        JoinStep("ride", "ride.clientID = client.clientID and ride.amount >= 50",
                 client + ("ride.driverID", "ride.amount", "ride.ride_start_time"), many=True),
        JoinStep("driver_cars_mapping",
                 "driver_cars_mapping.driverID = ride.driverID and ride.ride_start_time between "
                 "driver_cars_mapping.belonging_from and driver_cars_mapping.belonging_until",
                 plain + ("driver_cars_mapping.carID",), during=_RIDE_DURING_PERIOD),
        JoinStep("cars", "driver_cars_mapping.carID = cars.carID", plain + ("cars.registration_number",)),
    )


# Clients however producers spell the role and status, with their large rides only.
LARGE_RIDES_SPEC = ExportSpec(
    role="client",
    key="clientID",
    subject_table="client",
    subject_columns=None,
    request_filter="status in ('new', 'New') and role in ('client', 'Client')",
    steps=large_ride_steps("first_name", "second_name"),
)
