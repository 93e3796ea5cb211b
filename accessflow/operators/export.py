"""Export operators: match subjects to requests and gather their records.

Two ways to build an export are offered:

* ``run_join_chain`` applies any configured chain of left joins, each with a
  free SQL condition and a column list, exactly as a spec states it. Catalyst
  extracts equality keys from the conditions and adaptive execution picks the
  join strategy.
* The stock client and driver exports are composed from the operators below,
  which return the same rows but keep working when one subject owns a large
  share of all rides (``attach_many``) and when an account has many ownership
  periods (``attach_periods``).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions import buckets


REQUEST_COLUMNS = ["role", "status", "requestDateTime"]
RIDE_COLUMNS = ["amount", "duration", "distance", "send_request_time", "ride_start_time"]
PERIOD_COLUMNS = ["carID", "belonging_from", "belonging_until"]
CAR_COLUMNS = ["registration_number", "type", "seats_number", "region", "colour", "country"]
CONTACT_COLUMNS = ("email", "first_name", "second_name")


@dataclass(frozen=True)
class JoinStep:
    """One configured left join: table name, SQL condition, columns kept after.

    ``columns`` are plain or qualified names (``ride.amount``); ``None`` keeps
    every column. Columns not listed are gone for later steps.

    Two hints change how the join runs, never its result. ``many`` says that the
    table may hold a large share of its rows for one key, as rides do. ``during``
    names a moment and the two bounds that ``on`` compares it with as strings, so
    rows meet only the periods of their own month.
    """

    table: str
    on: str
    columns: tuple[str, ...] | None = None
    many: bool = False
    during: tuple[str, str, str] | None = None


@dataclass(frozen=True)
class ExportSpec:
    """Which requests to answer and how to gather each subject's records."""

    role: str
    key: str
    subject_table: str
    subject_columns: tuple[str, ...] | None
    steps: tuple[JoinStep, ...]
    request_filter: str = "status = 'new'"
    # Address, first name and second name, as the finished export calls them.
    contact: tuple[str, str, str] = CONTACT_COLUMNS


def subject_request_join(subjects: DataFrame, pending: DataFrame, key: str,
                         request_columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """Subject rows that have a pending request, with the request's fields.

    Exact string match of the subject key with the row key; unknown ids drop
    out and a subject id present in two rows gives two rows. The key appears
    once, subject columns first.
    """
    requests = pending.select(F.col("rowkey").alias(key), *request_columns)
    return subjects.join(requests, key, "inner").select(
        key, *[c for c in subjects.columns if c != key], *request_columns)


def attach_many(subjects: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left join subjects to their many fact rows (rides) on ``key``.

    Same rows as ``subjects LEFT JOIN facts USING (key)``: each subject row
    gets one row per matching fact, or one row of nulls. It is computed as an
    inner join plus the subjects without any fact, because in a left join the
    fact side cannot be split when one key holds a large share of the facts,
    while in an inner join adaptive execution splits skewed partitions or
    broadcasts subjects that turn out small. Subjects without facts
    are found from distinct fact keys, which aggregate partially before the
    shuffle, so a hot key costs one row per map task.
    """
    fact_cols = [c for c in facts.columns if c != key]
    facts = facts.where(F.col(key).isNotNull())
    subject_cols = [c for c in subjects.columns if c != key]
    matched = facts.join(subjects, key, "inner").select(key, *subject_cols, *fact_cols)
    keys = facts.select(key).join(subjects.select(key), key, "left_semi").distinct()
    fact_types = dict(facts.dtypes)
    unmatched = subjects.join(keys, key, "left_anti").select(
        key, *subject_cols, *[F.lit(None).cast(fact_types[c]).alias(c) for c in fact_cols])
    return matched.unionByName(unmatched)


def _as_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def _period_bounds(compare: str, start: Column, end: Column) -> tuple[tuple[Column, Column], Column]:
    """Month bounds a period spans, and whether it can match anything at all."""
    if compare == "string":
        usable = start.isNotNull() & end.isNotNull() & (start <= end)
        return buckets.string_period_ranks(start, end), usable
    if compare == "date":
        lo, hi = _as_date(start), _as_date(end)
        return buckets.date_period_ranks(lo, hi), lo.isNotNull() & hi.isNotNull() & (lo <= hi)
    raise ValueError(f"unknown period comparison {compare!r}")


def _row_side(compare: str, moment: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """The exact match condition and the bucket of the row's moment."""
    if compare == "string":
        return (start <= moment) & (moment <= end), buckets.string_month_bucket(moment)
    day = _as_date(F.substring(moment, 1, 10))
    return (_as_date(start) <= day) & (day <= _as_date(end)), buckets.date_month_bucket(day)


_SALT_SPREAD = 1024


# Columns that vary between the rides of one subject; the salt of a row that
# cannot match is a hash of those present, so reports that need few columns
# still prune the rest.
_SALT_COLUMNS = ("driverID", "clientID", "send_request_time", "ride_start_time", "amount",
                 "distance")


def _unmatchable_bucket(rows: DataFrame) -> Column:
    """A negative number below -1 derived from the row, for rows that cannot match."""
    present = [F.col(c) for c in _SALT_COLUMNS if c in rows.columns] or [F.col(rows.columns[0])]
    return (F.lit(-2) - F.pmod(F.xxhash64(*present), F.lit(_SALT_SPREAD))).cast("int")


def attach_periods(rows: DataFrame, periods: DataFrame, key: str = "driverID",
                   moment: str = "ride_start_time", compare: str = "string",
                   moments: DataFrame | None = None, details: Sequence[str] = ()) -> DataFrame:
    """Left join each row to the periods of its ``key`` that contain ``moment``.

    ``compare="string"`` keeps ``belonging_from <= moment <= belonging_until``
    as a plain string comparison (a ride on a period's last day does not match,
    reversed bounds match nothing, nulls fail). ``compare="date"`` compares the
    calendar date of the first ten characters with the bounds read as dates.
    Overlapping or repeated periods multiply rows; no match gives nulls. This
    is a range join, not an as-of join.

    Periods are repeated into every month bucket they span and the join key is
    ``(key, bucket)``, so each ride meets only periods of its own month; the
    exact condition is applied on top. Only months between the first and last
    ``moment`` get buckets; ``moments`` may name a plain table that holds all of
    them, which is cheaper to scan than ``rows`` that come out of joins. ``details``
    are further columns of ``periods`` to take over.
    """
    taken = [*PERIOD_COLUMNS, *details]
    p = periods.select(F.col(key).alias("_p_key"), *[F.col(c).alias(f"_p_{c}") for c in taken])
    bounds, usable = _period_bounds(compare, F.col("_p_belonging_from"), F.col("_p_belonging_until"))
    cond, row_bucket = _row_side(compare, F.col(moment), F.col("_p_belonging_from"),
                                 F.col("_p_belonging_until"))
    months = buckets.month_span(rows if moments is None else moments, row_bucket)
    p = buckets.with_period_buckets(p.where(usable), bounds, "_p_bucket",
                                    catch_all=compare == "string", months=months)
    # Rows without a usable moment cannot match; a salted bucket below any
    # period's buckets spreads them instead of sending them all to one reducer.
    left = rows.withColumn("_r_bucket", F.coalesce(row_bucket, _unmatchable_bucket(rows)))
    joined = left.join(
        p, (F.col(key) == F.col("_p_key")) & (F.col("_r_bucket") == F.col("_p_bucket")) & cond,
        "left")
    return joined.select(*rows.columns, *[F.col(f"_p_{c}").alias(c) for c in taken])


def attach_cars(rows: DataFrame, cars: DataFrame, car_key: str = "carID") -> DataFrame:
    """Left join car attributes on car id; the cars' id is kept as ``cars_carID``.

    A car id present twice in ``cars`` gives two rows; an unknown or null car
    id gives null car columns, so ``carID`` and ``cars_carID`` then differ.
    """
    c = cars.select(F.col("carID").alias("cars_carID"), *CAR_COLUMNS)
    # Rows without a car id cannot match; they join on a salted stand-in (and
    # a condition that rejects it) so they spread over reducers.
    salt = F.concat(F.lit("\u0000"), _unmatchable_bucket(rows).cast("string"))
    left = rows.withColumn("_car_key", F.coalesce(F.col(car_key), salt))
    cond = (F.col("_car_key") == F.col("cars_carID")) & F.col(car_key).isNotNull()
    return left.join(c, cond, "left").select(*rows.columns, "cars_carID", *CAR_COLUMNS)


def strip_contact(export: DataFrame, contact: Sequence[str] = CONTACT_COLUMNS) -> DataFrame:
    """Rows that will be delivered (address present) without the contact columns."""
    return export.where(F.col("email").isNotNull()).drop(*contact)


# --- configured join chains ----------------------------------------------


def _split_name(name: str) -> tuple[str | None, str]:
    if "." in name:
        qualifier, bare = name.rsplit(".", 1)
        return qualifier, bare
    return None, name


def _qualified(origin: tuple[str | None, str]) -> Column:
    qualifier, name = origin
    return F.col(f"`{name}`" if qualifier is None else f"`{qualifier}`.`{name}`")


def _with_month_buckets(acc: DataFrame, right: DataFrame, step: JoinStep,
                        tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides with a month bucket, and the equality that ``step.during`` implies."""
    moment, start, end = step.during
    table, bare = _split_name(moment)
    months = buckets.month_span(tables[table], buckets.string_month_bucket(F.col(bare)))
    start, end = (F.col(_split_name(name)[1]) for name in (start, end))
    right = buckets.with_period_buckets(right.where(start <= end), buckets.string_period_ranks(start, end),
                                        "_period_month", catch_all=True, months=months)
    acc = acc.withColumn("_row_month", buckets.string_month_bucket(F.col(moment)))
    return acc, right, F.col("_row_month") == F.col("_period_month")


def _left_join_many(acc: DataFrame, table: str, rows: DataFrame, on: Column, text: str,
                    origins: Sequence[tuple[str | None, str]]) -> DataFrame:
    """``acc LEFT JOIN table`` as an inner join plus the rows without a match.

    Adaptive execution splits a hot key on both sides of an inner join, but not on the
    right of a left join. A sort merge join holds the right rows of one key in memory, so
    the many rows go to the left. Whether a row has a match depends only on the columns
    that the condition names; distinct values of those, found with a partial aggregation,
    tell it without joining all rows again.
    """
    right = rows.alias(table)
    kept = [*origins, *[(table, c) for c in rows.columns]]
    if len(set(kept)) == len(kept):
        matched = right.join(acc, on, "inner").select(*[_qualified(o) for o in kept])
    else:  # The table was joined before: its columns can only be told apart by position.
        matched = acc.join(right, on, "inner")
    used = [F.col(f"`{c}`") for c in rows.columns if re.search(rf"(?i)\b{re.escape(c)}\b", text)]
    values = rows.select(*used).distinct() if used else rows
    nulls = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes]
    # By position: the columns of the first part keep their table names for later steps.
    return matched.union(acc.join(values.alias(table), on, "left_anti").select("*", *nulls))


def run_join_chain(start: DataFrame, start_qualifier: str, tables: Mapping[str, DataFrame],
                   steps: Sequence[JoinStep]) -> DataFrame:
    """Apply configured left joins in order and return flat, uniquely named columns.

    Each step is ``acc LEFT JOIN table ON <condition>`` followed by the step's
    column list. Conditions may use any column still kept, qualified by the
    bare table name. With no steps the start rows come back unchanged. When a
    name occurs twice in the end (``*`` after joining two tables that both have
    ``carID``), the later one is named ``<table>_<name>``.
    """
    acc = start.alias(start_qualifier)
    origins: list[tuple[str | None, str]] = [(start_qualifier, c) for c in start.columns]
    for step in steps:
        right, on = tables[step.table], F.expr(step.on)
        if step.during is not None:
            acc, periods, same_month = _with_month_buckets(acc, right, step, tables)
            acc = acc.join(periods.alias(step.table), on & same_month, "left").drop(
                "_row_month", "_period_month")
        elif step.many:
            acc = _left_join_many(acc, step.table, right, on, step.on, origins)
        else:
            acc = acc.join(right.alias(step.table), on, "left")
        if step.columns is None:
            origins = origins + [(step.table, c) for c in right.columns]
        else:
            acc = acc.select(*[F.col(c) for c in step.columns])
            origins = [_resolve_origin(c, origins) for c in step.columns]
    seen: set[str] = set()
    names = []
    for qualifier, name in origins:
        names.append(name if name not in seen else f"{qualifier}_{name}")
        seen.add(name)
    if len(set(names)) != len(names) or names != acc.columns:
        acc = acc.toDF(*names)
    return acc


def _resolve_origin(name: str, origins: list[tuple[str | None, str]]) -> tuple[str | None, str]:
    qualifier, bare = _split_name(name)
    if qualifier is not None:
        return qualifier, bare
    for q, n in origins:
        if n == bare:
            return q, n
    return None, bare


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail before any write when an export lacks its key or contact columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"export lacks required columns {missing}; has {df.columns}")
