"""Data-quality audits that explain why an export is missing, large or blocked.

Each audit pre-aggregates the large tables by key before joining, so the
fleet account and the corporate client do not concentrate rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions import buckets
from accessflow.operators.components import component_stars


def orphan_ids(rides: DataFrame, subjects: DataFrame, ride_column: str, subject_key: str,
               kind: str) -> DataFrame:
    """Ids named by rides that match no subject row, with their ride counts."""
    per_id = (rides.where(F.col(ride_column).isNotNull())
              .groupBy(F.col(ride_column).alias("id")).agg(F.count(F.lit(1)).alias("rides")))
    known = subjects.select(F.col(subject_key).alias("id")).distinct()
    return per_id.join(known, "id", "left_anti").select(
        F.lit(kind).alias("kind"), "id", F.col("rides").cast("bigint").alias("rides"))


def duplicate_ids(subjects: DataFrame, key: str, role: str) -> DataFrame:
    """Ids held by two or more rows, with the number of distinct whole rows.

    Exact copies collapse in the first aggregation (nulls compare equal in
    grouping), so both counts come from one pass plus a small second one.
    """
    copies = subjects.groupBy(*subjects.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (copies.groupBy(F.col(key).alias("subject_id"))
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(role).alias("role"), "subject_id", "rows", "distinct_rows"))


def overlapping_periods(mapping: DataFrame) -> DataFrame:
    """Pairs of distinct ownership periods of one driver whose closed ranges meet.

    Order a pair by (from, until, carID): ``a`` first. Since ``a`` starts no
    later than ``b``, the ranges meet exactly when ``b`` starts within ``a``.
    So ``a`` is repeated into the month buckets it spans and ``b`` goes only to
    the bucket of its start: every pair is looked at once, in one bucket, and
    periods that are months apart are never compared.
    """
    periods = (mapping.where(F.col("belonging_from").isNotNull()
                             & F.col("belonging_until").isNotNull()
                             & (F.col("belonging_from") <= F.col("belonging_until")))
               .select("driverID", "carID", "belonging_from", "belonging_until").distinct())
    start = buckets.string_month_bucket(F.col("belonging_from"))
    spans = buckets.with_period_buckets(
        periods, buckets.string_period_ranks(F.col("belonging_from"), F.col("belonging_until")),
        "bucket", catch_all=True, months=buckets.month_span(periods, start))
    a = spans.select(*[F.col(c).alias(f"{c}_a") for c in spans.columns])
    b = periods.select(*[F.col(c).alias(f"{c}_b") for c in periods.columns],
                       start.alias("bucket_b"))
    cond = ((F.col("driverID_a") == F.col("driverID_b")) & (F.col("bucket_a") == F.col("bucket_b"))
            & (F.struct("belonging_from_a", "belonging_until_a", "carID_a")
               < F.struct("belonging_from_b", "belonging_until_b", "carID_b"))
            & (F.col("belonging_from_b") <= F.col("belonging_until_a")))
    return a.join(b, cond).select(
        F.col("driverID_a").alias("driverID"),
        F.col("carID_a").alias("car_a"), F.col("belonging_from_a").alias("from_a"),
        F.col("belonging_until_a").alias("until_a"),
        F.col("carID_b").alias("car_b"), F.col("belonging_from_b").alias("from_b"),
        F.col("belonging_until_b").alias("until_b"))


def profile_counts(subjects: DataFrame, key: str) -> DataFrame:
    """Rows and rows with an address per subject id."""
    return subjects.groupBy(F.col(key).alias("subject_id")).agg(
        F.count(F.lit(1)).alias("profile_rows"), F.count("email").alias("addressed_rows"))


def missing_addresses(pending: DataFrame, subjects: DataFrame, key: str, role: str) -> DataFrame:
    """Pending requests whose subject exists but has no row with an address."""
    counts = profile_counts(subjects, key)
    return (pending.where(F.col("role") == role)
            .join(counts, F.col("customerId") == F.col("subject_id"))
            .where(F.col("addressed_rows") == 0)
            .select(F.lit(role).alias("role"), "subject_id",
                    F.col("profile_rows").cast("bigint").alias("profile_rows")))


def shared_addresses(pending: DataFrame, subjects: DataFrame, key: str, role: str) -> DataFrame:
    """Addresses carried by two or more distinct pending subjects of one role."""
    ids = pending.where(F.col("role") == role).select(F.col("customerId").alias(key))
    rows = subjects.join(ids, key, "left_semi").where(F.col("email").isNotNull())
    return (rows.groupBy("email").agg(F.countDistinct(key).cast("bigint").alias("subjects"))
            .where(F.col("subjects") >= 2)
            .select(F.lit(role).alias("role"), "email", "subjects"))


def unknown_subjects(pending: DataFrame, subject_ids: dict[str, DataFrame]) -> DataFrame:
    """Pending requests whose id is unknown in their own role's table."""
    parts = []
    for role, ids in subject_ids.items():
        known = ids.select(F.col(ids.columns[0]).alias("customerId")).distinct()
        parts.append(pending.where(F.col("role") == role).join(known, "customerId", "left_anti"))
    return _union(parts).select("rowkey", "role", "requestDateTime", "msg_timestamp")


def role_mismatches(pending: DataFrame, subject_ids: dict[str, DataFrame]) -> DataFrame:
    """Pending requests unknown in their own role's table but known in another."""
    parts = []
    for role, ids in subject_ids.items():
        own = ids.select(F.col(ids.columns[0]).alias("customerId")).distinct()
        for other, other_ids in subject_ids.items():
            if other == role:
                continue
            found = other_ids.select(F.col(other_ids.columns[0]).alias("customerId")).distinct()
            parts.append(pending.where(F.col("role") == role)
                         .join(own, "customerId", "left_anti")
                         .join(found, "customerId", "left_semi")
                         .select("rowkey", "role", F.lit(other).alias("found_in")))
    return _union(parts)


def repaired_id(text: Column) -> Column:
    """An id without outer spaces, tabs and line breaks, and with its leading zeros."""
    bare = F.btrim(text, F.lit(" \t\r\n"))
    return F.when(F.regexp_like(bare, F.lit(r"^[0-9]{1,9}\z")), F.lpad(bare, 10, "0")).otherwise(bare)


def misspelt_ids(pending: DataFrame, subject_ids: dict[str, DataFrame]) -> DataFrame:
    """Pending requests of no known subject whose repaired id names one."""
    parts = []
    for role, ids in subject_ids.items():
        known = ids.select(F.col(ids.columns[0]).alias("customerId")).distinct()
        unknown = pending.where(F.col("role") == role).join(known, "customerId", "left_anti")
        parts.append(unknown.withColumn("subject_id", repaired_id(F.col("customerId")))
                     .join(known.withColumnRenamed("customerId", "subject_id"), "subject_id", "left_semi"))
    return _union(parts).select("rowkey", "role", "subject_id", "msg_timestamp")


def unheard_requesters(rejected: DataFrame, accepted: DataFrame, subject_ids: dict[str, DataFrame]) -> DataFrame:
    """Subjects named by rejected records after their last accepted message.

    A record names a subject by its key, or by a run of exactly ten digits anywhere in
    its value. ``rejected`` has ``key, value`` and the record's position, each record
    once.
    """
    found = F.regexp_extract_all("value", F.lit("(?<![0-9])[0-9]{10}(?![0-9])"), F.lit(0))
    place = F.struct("timestamp", "partition", "offset")
    named = rejected.where(F.col("value").isNotNull()).select(
        place.alias("place"), F.explode(F.array_distinct(F.array_append(found, F.col("key")))).alias("subject_id"))
    heard = accepted.groupBy(F.col("customerId").alias("subject_id")).agg(F.max(place).alias("heard"))
    parts = []
    for role, ids in subject_ids.items():
        known = ids.select(F.col(ids.columns[0]).alias("subject_id")).distinct()
        parts.append(named.join(known, "subject_id", "left_semi").withColumn("role", F.lit(role)))
    return (_union(parts).join(heard, "subject_id", "left")
            .where(F.col("heard").isNull() | (F.col("heard") < F.col("place")))
            .groupBy("role", "subject_id")
            .agg(F.count(F.lit(1)).alias("rejected"), F.max("place.timestamp").alias("last_rejected_at")))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def identity_clusters(nodes: DataFrame,
                      checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Connected components of subject accounts linked by a shared address.

    ``nodes`` has ``role, subject_id, email``. Addresses are compared after
    trimming outer spaces, tabs and line breaks and lower-casing. Accounts and
    addresses form one graph, whose components are the clusters.
    """
    norm = F.lower(F.regexp_replace(F.col("email"), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    account = F.concat(F.lit("n"), F.col("role"), F.lit("\u0000"), F.col("subject_id"))
    vertices = nodes.select("role", "subject_id", account.alias("vertex")).distinct()
    edges = (nodes.where(F.col("email").isNotNull())
             .select(account.alias("u"), F.concat(F.lit("a"), norm).alias("v")))
    stars = component_stars(edges, checkpoint)
    centre = stars.select(F.col("u").alias("vertex"), F.col("v").alias("centre"))
    labelled = (vertices.join(centre, "vertex", "left")
                .select("role", "subject_id", F.coalesce("centre", "vertex").alias("label")))
    clusters = labelled.groupBy("label").agg(
        F.min("subject_id").alias("cluster_id"), F.count(F.lit(1)).cast("bigint").alias("size"))
    return labelled.join(clusters, "label").select("role", "subject_id", "cluster_id", "size")
