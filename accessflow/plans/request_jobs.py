"""Jobs over the request topic and the request state.

Each job takes a session and a data folder holding the tables and returns a
DataFrame. Jobs that must write (intake, compaction) do so below a fresh run
folder inside the shared work folder (see ``accessflow.session``).
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.functions.timecols import utc_instant
from accessflow.operators import intake
from accessflow.operators import request_analytics as ra
from accessflow.operators import state as st
from accessflow.plans.inputs import Inputs
from accessflow.session import new_run_dir
from accessflow.sources import tables
from accessflow.sources.store import RequestStore

# The moment the backlog and deadline reports are taken at, and the answer
# deadline in days.
REPORT_AS_OF = "2025-01-01 00:00:00"
ANSWER_DEADLINE_DAYS = 30
# The past moment the audit reconstruction of the state looks at.
AUDIT_AS_OF = "2024-07-01 00:00:00"
# The refresh takes the history in runs that end at these moments, and a last one.
RUN_ENDS = ("2024-05-01 00:00:00", "2024-09-01 00:00:00")


def run_batch_intake(messages: DataFrame, store: RequestStore) -> None:
    """Validate a batch of records, append rejects and accepted requests.

    The records are classified once and kept (memory, spilling to disk) for the
    two writes. Each write is skipped when it has no rows. Running the same
    records again appends rows that collapse on read, so the state is unchanged.
    """
    classified = intake.classify(messages.select("topic", "partition", "offset", "timestamp", "value"))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append_rejects(classified.where(F.col("reason").isNotNull()))
        accepted = classified.where(F.col("reason").isNull())
        store.append_requests(st.request_rows(intake.request_keying(accepted)))
    finally:
        classified.unpersist()


def _intake_store(spark: SparkSession, data_dir: str) -> RequestStore:
    inp = Inputs(spark, data_dir)
    store = RequestStore(spark, new_run_dir(spark, "request-store"))
    run_batch_intake(inp.messages, store)
    return store


def message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a payload: position, record time and raw text, copies once."""
    return intake.message_payloads(Inputs(spark, data_dir).messages)


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four request fields of each record, null unless a strict JSON object."""
    return intake.request_parse(Inputs(spark, data_dir).messages)


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted messages."""
    return intake.request_validate(Inputs(spark, data_dir).messages)


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record with the first reason it fails."""
    return intake.request_rejects(Inputs(spark, data_dir).messages)


def request_keying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages with their row key."""
    return intake.request_keying(Inputs(spark, data_dir).accepted()).select(
        "rowkey", "partition", "offset", "timestamp", "customerId", "role", "status",
        "requestDateTime")


def request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake into a new store and return its latest request per key."""
    return _intake_store(spark, data_dir).latest_requests()


def batch_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole dump in one batch run and return the written state."""
    return _intake_store(spark, data_dir).latest_requests()


def request_status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status writes applied to the state: effective status and when it was written."""
    inp = Inputs(spark, data_dir)
    return st.status_update_view(inp.request_rows(), inp.status_updates)


def request_state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current request state, one row per key."""
    return Inputs(spark, data_dir).state()


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open requests of the served roles."""
    return Inputs(spark, data_dir).pending()


def pending_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests per served role."""
    return st.pending_request_count(Inputs(spark, data_dir).pending())


def request_key_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending client requests keyed by the client spec's key name."""
    return st.rename_key(Inputs(spark, data_dir).pending_of("client"), "clientID")


def request_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state as it stood at the audit moment."""
    inp = Inputs(spark, data_dir)
    return st.state_as_of(inp.request_rows(), inp.status_updates, AUDIT_AS_OF)


def request_state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the request history and status writes into one state table."""
    inp = Inputs(spark, data_dir)
    store = _intake_store(spark, data_dir)
    return store.compact(os.path.join(store.root, "compacted-state"), inp.status_updates)


def request_state_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take requests and status writes in several runs, folding each into the compacted state."""
    inp = Inputs(spark, data_dir)
    store = RequestStore(spark, new_run_dir(spark, "request-store"))
    for run in range(len(RUN_ENDS) + 1):
        def arrived(moment: str) -> Column:
            return sum((F.col(moment) >= utc_instant(end)).cast("int") for end in RUN_ENDS) == run

        run_batch_intake(inp.messages.where(arrived("timestamp")), store)
        store.append_status_writes(inp.status_updates.where(arrived("written_at")))
        store.refresh()
    return store.state()


def request_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of the keys that the support desk asks for, from the compacted state."""
    store = _intake_store(spark, data_dir)
    store.append_status_writes(Inputs(spark, data_dir).status_updates)
    store.refresh()
    return store.lookup(tables.read_table(spark, data_dir, "status_inquiries"))


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail of every key, in time order."""
    inp = Inputs(spark, data_dir)
    return ra.status_history(inp.accepted(), inp.status_updates)


def request_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each answered message waited for its completion."""
    inp = Inputs(spark, data_dir)
    return ra.turnaround(inp.accepted(), inp.status_updates)


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys completed and then opened again by a later message."""
    inp = Inputs(spark, data_dir)
    return ra.reopened(inp.state(), inp.accepted(distinct=False), inp.status_updates)


def overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests older than the answer deadline."""
    return ra.overdue(Inputs(spark, data_dir).pending(), REPORT_AS_OF, ANSWER_DEADLINE_DAYS)


def pending_backlog_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open backlog per role and waiting-time bucket."""
    return ra.backlog_by_age(Inputs(spark, data_dir).pending(), REPORT_AS_OF)


def daily_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests and distinct requesters per day and role."""
    return ra.daily_volume(Inputs(spark, data_dir).accepted())


def approx_distinct_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct requesters per day and role."""
    return ra.approx_daily_requesters(Inputs(spark, data_dir).accepted(distinct=False))


def frequent_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty ids sending the most accepted requests."""
    return ra.top_requesters(Inputs(spark, data_dir).accepted())


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw role and status values sent by producers and kept in the state."""
    inp = Inputs(spark, data_dir)
    return ra.role_status_values(inp.accepted(), inp.latest_requests())


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per day and reason."""
    return ra.reject_counts_per_day(intake.rejected_messages(Inputs(spark, data_dir).messages))


def role_conflict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys that received requests under more than one role."""
    inp = Inputs(spark, data_dir)
    return ra.role_conflicts(inp.accepted(distinct=False), inp.latest_requests())


def request_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of daily accepted requests per served role for four weeks."""
    return ra.volume_forecast(Inputs(spark, data_dir).accepted())


def monthly_answer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per month and role: answered in time, late, withdrawn or still open."""
    inp = Inputs(spark, data_dir)
    return ra.answer_report(inp.accepted(), inp.status_updates, ANSWER_DEADLINE_DAYS)


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields of which type producers send each day."""
    return ra.field_profile(Inputs(spark, data_dir).messages)
