"""Every query with a SQL statement of its result matches DuckDB at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accessflow.plans import export_jobs as xj
from accessflow.plans import history_jobs as hj
from accessflow.plans import request_jobs as rj
from accessflow.plans import table_jobs as tj
from accessflow.plans.oracles import DELIVERED_ROWS_SQL, ORACLE_SQL
from accessflow.streaming import jobs as sj

from rowcompare import compare, duckdb_over

JOBS = {
    "message_payloads": rj.message_payloads, "request_parse": rj.request_parse,
    "request_validate": rj.request_validate, "request_rejects": rj.request_rejects,
    "request_keying": rj.request_keying, "request_upsert": rj.request_upsert,
    "batch_request_intake": rj.batch_request_intake,
    "request_status_update": rj.request_status_update, "request_state_scan": rj.request_state_scan,
    "request_state_compaction": rj.request_state_compaction,
    "pending_requests": rj.pending_requests, "pending_request_count": rj.pending_request_count,
    "request_key_rename": rj.request_key_rename, "request_state_as_of": rj.request_state_as_of,
    "request_status_history": rj.request_status_history,
    "request_turnaround": rj.request_turnaround, "reopened_requests": rj.reopened_requests,
    "overdue_requests": rj.overdue_requests, "pending_backlog_by_age": rj.pending_backlog_by_age,
    "daily_request_volume": rj.daily_request_volume, "status_value_counts": rj.status_value_counts,
    "reject_reason_counts": rj.reject_reason_counts, "role_conflict_keys": rj.role_conflict_keys,
    "catalog_table_scan": xj.catalog_table_scan, "subject_request_join": xj.subject_request_join,
    "driver_request_join": xj.driver_request_join, "subject_rides_join": xj.subject_rides_join,
    "ride_car_interval_join": xj.ride_car_interval_join, "car_lookup_join": xj.car_lookup_join,
    "client_export": xj.client_export, "export_projection": xj.export_projection,
    "driver_export": xj.driver_export, "driver_export_date_bounds": xj.driver_export_date_bounds,
    "export_join_chain": xj.export_join_chain, "export_strip_contact": xj.export_strip_contact,
    "driver_car_history_export": xj.driver_car_history_export,
    "export_recipients": xj.export_recipients, "recipient_names": xj.recipient_names,
    "completion_markers": xj.completion_markers, "client_fulfilment": xj.client_fulfilment,
    "fulfilment_resume": xj.fulfilment_resume, "driver_fulfilment": xj.driver_fulfilment,
    "fulfilment_cycle": xj.fulfilment_cycle,
    "delivery_manifest": xj.delivery_manifest, "export_delivery_files": xj.export_delivery_files,
    "export_rows_per_subject": xj.export_rows_per_subject, "largest_exports": xj.largest_exports,
    "export_row_multiplication": xj.export_row_multiplication,
    "cars_without_rides": xj.cars_without_rides, "rides_without_car": xj.rides_without_car,
    "last_day_rides": xj.last_day_rides, "client_amount_totals": xj.client_amount_totals,
    "subject_data_inventory": xj.subject_data_inventory,
    "missing_address_subjects": xj.missing_address_subjects,
    "shared_address_subjects": xj.shared_address_subjects,
    "unknown_subject_requests": xj.unknown_subject_requests,
    "role_mismatch_requests": xj.role_mismatch_requests, "orphan_rides": xj.orphan_rides,
    "duplicate_subject_ids": xj.duplicate_subject_ids, "ownership_overlaps": xj.ownership_overlaps,
    "export_ride_months": xj.export_ride_months,
    "request_state_refresh": rj.request_state_refresh, "request_state_lookup": rj.request_state_lookup,
    "monthly_answer_report": rj.monthly_answer_report, "message_field_profile": rj.message_field_profile,
    "export_spec_fulfilment": xj.export_spec_fulfilment,
    "subject_access_package": xj.subject_access_package,
    "misspelt_id_requests": xj.misspelt_id_requests, "unheard_requesters": xj.unheard_requesters,
    "delivery_retention_sweep": hj.delivery_retention_sweep, "delivery_incidents": hj.delivery_incidents,
    "car_period_repair": hj.car_period_repair,
    "business_tables_setup": tj.business_tables_setup, "table_load_if_empty": tj.table_load_if_empty,
    "request_stream_source": sj.request_stream_source,
    "stream_request_intake": sj.stream_request_intake,
    "stream_request_dedup": sj.stream_request_dedup, "stream_reject_counts": sj.stream_reject_counts,
    "stream_requests_per_hour": sj.stream_requests_per_hour,
    "stream_pending_backlog": sj.stream_pending_backlog,
    "stream_late_messages": sj.stream_late_messages,
}


@pytest.fixture(scope="module")
def duck(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_sql(spark, sf01, duck, name):
    diff = compare(JOBS[name](spark, sf01), duck, ORACLE_SQL[name])
    assert diff is None, diff


def test_odd_tables(spark, data_root):
    """Nulls, repeated rows and repeated keys: the core queries still match."""
    odd = data_root.rstrip("/") + "/odd"
    duck = duckdb_over(odd)
    for name in ("request_rejects", "request_state_scan", "client_export", "driver_export",
                 "ownership_overlaps", "duplicate_subject_ids", "recipient_names", "request_state_lookup",
                 "monthly_answer_report", "message_field_profile", "subject_access_package",
                 "misspelt_id_requests", "unheard_requesters", "delivery_retention_sweep",
                 "delivery_incidents", "car_period_repair", "export_rows_per_subject",
                 "export_row_multiplication"):
        diff = compare(JOBS[name](spark, odd), duck, ORACLE_SQL[name])
        assert diff is None, (name, diff)


def test_ride_months_add_up_to_all_rides(spark, data_root):
    """Rides without a request time stay in the summary, under a null month."""
    odd = data_root.rstrip("/") + "/odd"
    months = xj.export_ride_months(spark, odd)
    assert compare(months, duckdb_over(odd), ORACLE_SQL["export_ride_months"]) is None
    rides = spark.read.parquet(odd + "/ride.parquet")
    for role, key in (("client", "clientID"), ("driver", "driverID")):
        counted = {r["subject_id"]: r["n"] for r in months.where(F.col("role") == role)
                   .groupBy("subject_id").agg(F.sum("rides").alias("n")).collect()}
        whole = {r[key]: r["count"] for r in rides.groupBy(key).count().collect()}
        assert counted == {subject: whole[subject] for subject in counted}
    assert months.where(F.col("month").isNull()).count() > 0


def test_delivery_files_hold_every_row_and_no_file_in_vain(spark, sf01, duck):
    index = xj.delivery_file_index(spark, sf01)
    assert compare(index.drop("files"), duck, DELIVERED_ROWS_SQL) is None
    listed = index.select("role", "subject_id", "email", F.explode("files").alias("file"))
    assert listed.count() == listed.distinct().count()
    for role, key in (("client", "clientID"), ("driver", "driverID")):
        files = [r["file"] for r in listed.where(F.col("role") == role).select("file").distinct().collect()]
        held = (spark.read.schema(f"{key} string").json(files)
                .select(F.col(key).alias("subject_id"), F.col("_metadata.file_path").alias("file")).distinct())
        named = listed.where(F.col("role") == role).select("subject_id", "file").distinct()
        assert held.exceptAll(named).count() == named.exceptAll(held).count() == 0
