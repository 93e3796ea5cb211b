"""Jobs that build, audit and deliver the client and driver exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessflow.operators import audits as au
from accessflow.operators import delivery as dl
from accessflow.operators import export as ex
from accessflow.operators.access_package import access_package
from accessflow.operators.delivery_runs import plan_runs
from accessflow.operators.export_sizes import client_export_counts, driver_export_counts
from accessflow.operators.intake import rejected_messages
from accessflow.operators.state import with_later_writes
from accessflow.plans import exports as xp
from accessflow.plans import fulfilment as ff
from accessflow.plans.inputs import Inputs
from accessflow.plans.specs import CLIENT_SPEC, LARGE_RIDES_SPEC, large_ride_steps
from accessflow.session import cut_lineage, new_run_dir, work_dir, write_and_reread
from accessflow.sources.store import RequestStore
from accessflow.sources.tables import catalog_table_scan as scan_table

# Seed and share of clients drawn for the manual review before delivery.
AUDIT_SAMPLE_SEED = 42
AUDIT_SAMPLE_FRACTION = 0.01
# Export rows that one delivery run holds at most.
RUN_ROWS = 10_000


def _client_export(inp: Inputs) -> DataFrame:
    return xp.client_export(inp.tables, inp.pending_of("client"))


def _matched_clients(inp: Inputs) -> DataFrame:
    """Pending clients with their contact data. Each has at least one export row, so
    who gets a delivery does not depend on the rides."""
    matched = xp.client_request_join(inp.tables, inp.pending_of("client"))
    return matched.select(*xp.CLIENT_SUBJECT_COLUMNS)


def _driver_export(inp: Inputs, compare: str = "string") -> DataFrame:
    return xp.driver_export(inp.tables, inp.pending_of("driver"), compare=compare)


# --- building the exports ------------------------------------------------------


def catalog_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cars table, by name, qualifiable as ``cars.<column>``."""
    return scan_table(spark, "cars", data_dir)


def subject_request_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with a pending request, with the request's fields."""
    inp = Inputs(spark, data_dir)
    return xp.client_request_join(inp.tables, inp.pending_of("client"))


def driver_request_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with a pending request, with the request's fields."""
    inp = Inputs(spark, data_dir)
    return xp.driver_request_join(inp.tables, inp.pending_of("driver"))


def subject_rides_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending drivers with all their rides; none gives one row of nulls."""
    inp = Inputs(spark, data_dir)
    subjects = xp.driver_subjects(inp.tables, inp.pending_of("driver"))
    return xp.subject_rides(inp.tables, subjects)


def ride_car_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending drivers' rides with the ownership period held at ride start."""
    inp = Inputs(spark, data_dir)
    subjects = xp.driver_subjects(inp.tables, inp.pending_of("driver"))
    return xp.ride_periods(inp.tables, subjects)


def car_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval-joined rides with the car's attributes (the driver export)."""
    return _driver_export(Inputs(spark, data_dir))


def client_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rides of every client with an open request."""
    return _client_export(Inputs(spark, data_dir))


def driver_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rides of every driver with an open request, with period and car."""
    return _driver_export(Inputs(spark, data_dir))


def driver_export_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver export whose period condition compares calendar dates."""
    return _driver_export(Inputs(spark, data_dir), compare="date")


def export_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example chain of configured left joins, run as written."""
    inp = Inputs(spark, data_dir)
    start = xp.client_request_join(inp.tables, inp.pending_of("client"))
    return ex.run_join_chain(start, "client", inp.tables.by_name(), large_ride_steps())


def export_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client spec run through the generic chain: projection after each join."""
    inp = Inputs(spark, data_dir)
    start = xp.client_request_join(inp.tables, inp.pending_of("client"))
    return ex.run_join_chain(start, CLIENT_SPEC.subject_table, inp.tables.by_name(),
                             CLIENT_SPEC.steps)


def export_strip_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliverable driver export rows without the contact columns."""
    return ex.strip_contact(_driver_export(Inputs(spark, data_dir)))


def driver_car_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ownership period of each pending driver with the car's details."""
    inp = Inputs(spark, data_dir)
    return xp.driver_car_history(inp.tables, inp.pending_of("driver"))


def sampled_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete exports of a repeatable random sample of pending clients.

    Each client of the export (a pending client with a client row) is drawn
    independently by a seeded hash of its id, so the draw is the same on every
    run and a client is never split. When the hash draws nobody, the client
    with the smallest hash is taken, so a non-empty export always yields at
    least one client to review. The draw runs over the small set of client ids;
    the export is then semi-joined to the drawn ids.
    """
    inp = Inputs(spark, data_dir)
    pending = inp.pending_of("client")
    unit = (F.xxhash64(F.col("clientID"), F.lit(AUDIT_SAMPLE_SEED)).bitwiseAND(
        F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    ids = cut_lineage(xp.client_request_join(inp.tables, pending).select("clientID").distinct()
                      .withColumn("_u", unit))
    least = ids.agg(F.min("_u")).first()[0]
    chosen = F.col("_u") < F.lit(AUDIT_SAMPLE_FRACTION)
    if least is not None and least >= AUDIT_SAMPLE_FRACTION:
        chosen = chosen | (F.col("_u") == F.lit(least))
    drawn = ids.where(chosen).select("clientID")
    return xp.client_export(inp.tables, pending).join(drawn, "clientID", "left_semi")


# --- delivery ---------------------------------------------------------------------


def export_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (client, address) pairs that get a delivery."""
    return dl.recipients(_matched_clients(Inputs(spark, data_dir)), "clientID")


def recipient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name each client recipient is addressed with."""
    return dl.recipient_names(_matched_clients(Inputs(spark, data_dir)), "clientID")


def recipient_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client recipient's rides as one sorted nested record."""
    return dl.recipient_bundles(_client_export(Inputs(spark, data_dir)), "clientID", ex.RIDE_COLUMNS)


def recipient_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cover letter per client recipient."""
    names = dl.recipient_names(_matched_clients(Inputs(spark, data_dir)), "clientID")
    return dl.recipient_letters(names, "clientID")


def completion_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One completion marker per answered pending client request."""
    inp = Inputs(spark, data_dir)
    return dl.completion_markers(inp.pending_of("client"), _matched_clients(inp), "clientID")


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver delivery: address, rows and rows with a known car."""
    export = _driver_export(Inputs(spark, data_dir))
    return (dl.deliverable(export).groupBy("driverID", "email")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count("cars_carID").cast("bigint").alias("rides_with_car")))


def export_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the client deliveries and letters, then read the records back."""
    export = _client_export(Inputs(spark, data_dir))
    schema = ff.record_schema(export)
    export = write_and_reread(ff.delivered_rows(export), "client-export")
    run_dir = new_run_dir(spark, "client-delivery")
    records, letters = os.path.join(run_dir, "records"), os.path.join(run_dir, "letters")
    ff.write_records(export, "clientID", records)
    ff.write_letters(export, "clientID", letters)
    written = ff.read_records(spark, records, schema)
    addresses = ff.read_letters(spark, letters, "clientID").select(dl.DELIVERY_ID, "email")
    return written.join(addresses, dl.DELIVERY_ID).select(
        "clientID", "email", *ex.RIDE_COLUMNS)


def fulfil_role(spark: SparkSession, inp: Inputs, role: str, store: RequestStore,
                state: DataFrame | None = None, stop_before_completions: bool = False,
                run_dir: str | None = None) -> DataFrame:
    """One fulfilment run for ``role`` over ``state`` (by default the inputs' state)."""
    key, subjects_of, gather_rows = (
        ("clientID", xp.client_subjects, xp.gather_client_rows) if role == "client"
        else ("driverID", xp.driver_subjects, xp.gather_driver_rows))
    return ff.fulfil(spark, role=role, key=key, state=inp.state() if state is None else state,
                     build_subjects=lambda pending: subjects_of(inp.tables, pending),
                     build_export=lambda subjects: gather_rows(inp.tables, subjects),
                     reachable=xp.addressed_keys(inp.tables, role),
                     store=store, run_dir=run_dir or new_run_dir(spark, f"{role}-fulfilment"),
                     stop_before_completions=stop_before_completions)


def _fulfil(spark: SparkSession, data_dir: str, role: str, store: RequestStore) -> DataFrame:
    return fulfil_role(spark, Inputs(spark, data_dir, store=store), role, store)


def client_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every pending client's export and complete the answered requests."""
    store = RequestStore(spark, new_run_dir(spark, "request-store"))
    return _fulfil(spark, data_dir, "client", store)


def driver_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every pending driver's export and complete the answered requests."""
    store = RequestStore(spark, new_run_dir(spark, "request-store"))
    return _fulfil(spark, data_dir, "driver", store)


def fulfilment_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled cycle serving both roles, then a second cycle that finds nothing.

    Clients and drivers are fulfilled against one request store; the second
    cycle sees the completions of the first and writes no delivery. Returns
    every completion in the store with the role it answered.
    """
    store = RequestStore(spark, new_run_dir(spark, "request-store"))
    for _ in range(2):
        inp = Inputs(spark, data_dir, store=store)
        state = inp.state()
        for role in ("client", "driver"):
            fulfil_role(spark, inp, role, store, state)
    answered = Inputs(spark, data_dir).state().select("rowkey", "role")
    return store.completions().join(answered, "rowkey").select("rowkey", "role", "status")


def export_spec_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver and complete the requests of the spec for large rides; one row per delivery."""
    store = RequestStore(spark, new_run_dir(spark, "request-store"))
    inp = Inputs(spark, data_dir, store=store)
    delivered = ff.fulfil_spec(spark, LARGE_RIDES_SPEC, inp.tables, inp.state(), store,
                               new_run_dir(spark, "large-rides-fulfilment"))
    return delivered.select("clientID", "email", "rows")


def delivery_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record files of every delivery that a fulfilment of both roles writes."""
    store = RequestStore(spark, new_run_dir(spark, "request-store"))
    inp = Inputs(spark, data_dir, store=store)
    pending, parts = inp.pending_snapshot, []
    for role, key in (("client", "clientID"), ("driver", "driverID")):
        run_dir = new_run_dir(spark, f"{role}-fulfilment")
        fulfil_role(spark, inp, role, store, pending, run_dir=run_dir)
        parts.append(ff.delivery_files(spark, run_dir, key).select(
            F.lit(role).alias("role"), F.col(key).alias("subject_id"), "email", "rows", "files"))
    return parts[0].unionByName(parts[1])


def fulfilment_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A client fulfilment stopped before its completions, then run again.

    The message log is read once. The second run takes the same pending requests, less
    those that the store has completed since.
    """
    store = RequestStore(spark, new_run_dir(spark, "request-store"))
    inp = Inputs(spark, data_dir, store=store)
    pending = inp.pending_snapshot
    fulfil_role(spark, inp, "client", store, pending, stop_before_completions=True)
    fulfil_role(spark, inp, "client", store, with_later_writes(pending, store.completions()))
    return store.completions().select("rowkey", "status")


# --- audits of the exports ----------------------------------------------------------


def _export_counts(inp: Inputs) -> DataFrame:
    return client_export_counts(inp.tables, inp.pending_of("client")).unionByName(
        driver_export_counts(inp.tables, inp.pending_of("driver")))


def export_rows_per_subject_of(inp: Inputs) -> DataFrame:
    profiles = F.col("profile_rows")
    return _export_counts(inp).select("role", "subject_id", (profiles * F.col("after_cars")).alias("rows"),
                                      (profiles * F.col("sent")).alias("rides"))


def export_rows_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rides in each pending subject's export."""
    return export_rows_per_subject_of(Inputs(spark, data_dir))


def delivery_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery run of each pending export that has an address, oldest request first."""
    inp = Inputs(spark, data_dir)
    sizes = (_export_counts(inp).where(F.col("addressed_rows") > 0)
             .select("role", "subject_id", (F.col("addressed_rows") * F.col("after_cars")).alias("rows")))
    requests = inp.pending_snapshot.select("role", F.col("rowkey").alias("subject_id"), "msg_timestamp",
                                           "msg_partition", "msg_offset")
    order = ["msg_timestamp", "msg_partition", "msg_offset", "subject_id"]
    return plan_runs(requests.join(sizes, ["role", "subject_id"]), order, RUN_ROWS).select(
        "role", "subject_id", "msg_timestamp", "rows", "run")


def largest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest pending exports per role (distributed top-k per role)."""
    sizes = cut_lineage(export_rows_per_subject_of(Inputs(spark, data_dir)))
    tops = [sizes.where(F.col("role") == role)
            .orderBy(F.desc("rows"), F.asc("subject_id")).limit(10)
            for role in ("client", "driver")]
    top = tops[0].unionByName(tops[1])
    rank = F.row_number().over(Window.partitionBy("role").orderBy(F.desc("rows"), F.asc("subject_id")))
    return top.select("role", rank.cast("int").alias("rank"), "subject_id", "rows")


def approx_export_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail export sizes per role."""
    sizes = export_rows_per_subject_of(Inputs(spark, data_dir))
    q = F.percentile_approx("rows", [0.5, 0.9, 0.99], 10000)
    return (sizes.groupBy("role").agg(q.alias("q"))
            .select("role", *[F.col("q")[i].cast("bigint").alias(n)
                              for i, n in enumerate(("p50", "p90", "p99"))]))


def export_row_multiplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pending driver: rows after the ride, period and car joins."""
    inp = Inputs(spark, data_dir)
    counts = driver_export_counts(inp.tables, inp.pending_of("driver"))
    return counts.select(F.col("subject_id").alias("driverID"), *[
        (F.col("profile_rows") * F.col(name)).alias(name) for name in ("after_rides", "after_periods", "after_cars")])


def _pending_driver_ids(inp: Inputs) -> DataFrame:
    return xp.driver_request_join(inp.tables, inp.pending_of("driver")).select("driverID").distinct()


def cars_without_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars a pending driver held that no ride of the export reaches."""
    inp = Inputs(spark, data_dir)
    ids = _pending_driver_ids(inp)
    held = (inp.tables.driver_cars_mapping.join(ids, "driverID", "left_semi")
            .select("driverID", "carID").distinct())
    used = (_driver_export(inp).where(F.col("carID").isNotNull())
            .select("driverID", "carID").distinct())
    return held.join(used, ["driverID", "carID"], "left_anti")


def rides_without_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pending driver: rides, and rides that match no ownership period."""
    inp = Inputs(spark, data_dir)
    t = inp.tables
    ids = cut_lineage(_pending_driver_ids(inp))
    rides = t.ride.join(ids, "driverID", "left_semi").select("driverID", "ride_start_time")
    periods = t.driver_cars_mapping.join(ids, "driverID", "left_semi")
    matched = ex.attach_periods(rides, periods)
    # A ride matching no period is the only kind of row with a null period car.
    counts = matched.groupBy("driverID").agg(
        F.count_if(F.col("carID").isNull()).cast("bigint").alias("unmatched"))
    totals = rides.groupBy("driverID").agg(F.count(F.lit(1)).cast("bigint").alias("rides"))
    return (ids.join(totals, "driverID", "left").join(counts, "driverID", "left")
            .select("driverID", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
                    F.coalesce("unmatched", F.lit(0)).cast("bigint").alias("unmatched")))


def last_day_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending drivers' rides that began on the last day of an ownership period."""
    inp = Inputs(spark, data_dir)
    t = inp.tables
    ids = _pending_driver_ids(inp)
    rides = (t.ride.join(ids, "driverID", "left_semi")
             .select("driverID", "ride_start_time",
                     F.substring("ride_start_time", 1, 10).alias("_day")))
    periods = (t.driver_cars_mapping.join(ids, "driverID", "left_semi")
               .where(F.col("belonging_from") <= F.col("belonging_until"))
               .select("driverID", "carID", "belonging_from", "belonging_until",
                       F.col("belonging_until").alias("_day")))
    return rides.join(periods, ["driverID", "_day"]).select(
        "driverID", "ride_start_time", "carID", "belonging_from", "belonging_until")


def client_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each pending client paid: rides, total amount, first and last ride."""
    inp = Inputs(spark, data_dir)
    ids = (xp.client_request_join(inp.tables, inp.pending_of("client"))
           .select("clientID").distinct())
    per_client = (inp.tables.ride.join(ids, "clientID", "left_semi").groupBy("clientID")
                  .agg(F.count(F.lit(1)).alias("rides"), F.sum("amount").alias("total_amount"),
                       F.min("send_request_time").alias("first_ride"),
                       F.max("send_request_time").alias("last_ride")))
    return ids.join(per_client, "clientID", "left").select(
        "clientID", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
        F.col("total_amount").cast("bigint").alias("total_amount"), "first_ride", "last_ride")


def subject_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each kind the service holds about each pending subject."""
    inp = Inputs(spark, data_dir)
    t = inp.tables
    pending = inp.pending()
    requests = inp.accepted().groupBy(F.col("customerId").alias("subject_id")).agg(
        F.count(F.lit(1)).alias("requests"))
    parts = []
    for role, subjects, key, ride_col in (("client", t.client, "clientID", "clientID"),
                                          ("driver", t.driver, "driverID", "driverID")):
        ids = pending.where(F.col("role") == role).select(F.col("customerId").alias("subject_id"))
        profiles = (subjects.groupBy(F.col(key).alias("subject_id"))
                    .agg(F.count(F.lit(1)).alias("profile_rows")).join(ids, "subject_id"))
        rides = (t.ride.where(F.col(ride_col).isNotNull())
                 .groupBy(F.col(ride_col).alias("subject_id")).agg(F.count(F.lit(1)).alias("rides")))
        if role == "driver":
            periods = (t.driver_cars_mapping.groupBy(F.col("driverID").alias("subject_id"))
                       .agg(F.count(F.lit(1)).alias("periods")))
        else:
            periods = None
        part = profiles.join(rides, "subject_id", "left")
        part = part.join(periods, "subject_id", "left") if periods is not None else part.withColumn(
            "periods", F.lit(0))
        parts.append(part.select(F.lit(role).alias("role"), "subject_id", "profile_rows", "rides",
                                 "periods"))
    both = parts[0].unionByName(parts[1]).join(requests, "subject_id", "left")
    return both.select("role", "subject_id",
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                         for c in ("profile_rows", "rides", "periods", "requests")])


def missing_address_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending subjects none of whose rows has an address."""
    inp = Inputs(spark, data_dir)
    t, pending = inp.tables, inp.pending()
    return au.missing_addresses(pending, t.client, "clientID", "client").unionByName(
        au.missing_addresses(pending, t.driver, "driverID", "driver"))


def shared_address_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses shared by several pending subjects of one role."""
    inp = Inputs(spark, data_dir)
    t, pending = inp.tables, inp.pending()
    return au.shared_addresses(pending, t.client, "clientID", "client").unionByName(
        au.shared_addresses(pending, t.driver, "driverID", "driver"))


def _subject_ids(inp: Inputs) -> dict[str, DataFrame]:
    return {"client": inp.tables.client.select("clientID"),
            "driver": inp.tables.driver.select("driverID")}


def unknown_subject_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests whose id matches no subject of their role."""
    inp = Inputs(spark, data_dir)
    return au.unknown_subjects(inp.pending(), _subject_ids(inp))


def role_mismatch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests whose id exists only in the other role's table."""
    inp = Inputs(spark, data_dir)
    return au.role_mismatches(inp.pending(), _subject_ids(inp))


def misspelt_id_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests of no known subject whose id, written properly, names one."""
    inp = Inputs(spark, data_dir)
    return au.misspelt_ids(inp.pending_snapshot, _subject_ids(inp))


def unheard_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects whose badly formed requests were rejected and who sent no good one since."""
    inp = Inputs(spark, data_dir)
    rejected = rejected_messages(inp.messages, extra=("key",))
    return au.unheard_requesters(rejected, inp.accepted(distinct=False), _subject_ids(inp))


def subject_access_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records held about each pending subject, one row per record."""
    inp = Inputs(spark, data_dir)
    return access_package(inp.tables, inp.pending_snapshot, inp.accepted())


def orphan_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named by rides that exist in no subject table."""
    t = Inputs(spark, data_dir).tables
    return au.orphan_ids(t.ride, t.driver, "driverID", "driverID", "driver").unionByName(
        au.orphan_ids(t.ride, t.client, "clientID", "clientID", "client"))


def duplicate_subject_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject ids present in more than one row."""
    t = Inputs(spark, data_dir).tables
    return au.duplicate_ids(t.client, "clientID", "client").unionByName(
        au.duplicate_ids(t.driver, "driverID", "driver"))


def ownership_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of overlapping ownership periods of one driver."""
    return au.overlapping_periods(Inputs(spark, data_dir).tables.driver_cars_mapping)


def subject_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked by shared addresses, directly or through a chain."""
    t = Inputs(spark, data_dir).tables
    nodes = (t.client.select(F.lit("client").alias("role"), F.col("clientID").alias("subject_id"), "email")
             .unionByName(t.driver.select(F.lit("driver").alias("role"),
                                          F.col("driverID").alias("subject_id"), "email")))
    work_dir(spark)
    return au.identity_clusters(nodes, checkpoint=cut_lineage)


def export_ride_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and amount per calendar month of each pending subject.

    A summary page for the export: one row per (role, subject, month of
    ``send_request_time``) with the number of ride rows (duplicates counted) and
    the sum of their non-null amounts. Rides without a request time have a row with
    a null month, so the months add up to all rides of the subject. Rides are counted
    once per ride, not once per subject row or ownership period. Grouping aggregates partially, so
    the fleet account's rides cost one row per month and task.
    """
    inp = Inputs(spark, data_dir)
    t = inp.tables
    parts = []
    for role, request_join, key in (("client", xp.client_request_join, "clientID"),
                                    ("driver", xp.driver_request_join, "driverID")):
        ids = request_join(t, inp.pending_of(role)).select(key).distinct()
        months = (t.ride.join(ids, key, "left_semi")
                  .groupBy(F.col(key).alias("subject_id"),
                           F.substring("send_request_time", 1, 7).alias("month"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("rides"),
                       F.sum("amount").cast("bigint").alias("total_amount")))
        parts.append(months.select(F.lit(role).alias("role"), "subject_id", "month", "rides",
                                   "total_amount"))
    return parts[0].unionByName(parts[1])
