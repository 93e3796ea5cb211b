"""Streaming jobs over the request topic, run until caught up.

Each job reads the topic dump below a data folder as a stream (a file source
standing in for the message log), processes everything available, stops and
returns the final result read back from what the query wrote. In production
the same queries run with ``INTAKE_TRIGGER`` (every 10 seconds) on a Kafka
source (``stream_messages_from_kafka``) and never stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from accessflow.operators.log_order import late_records
from accessflow.operators.state import pending_request_count, pending_requests
from accessflow.plans import export_jobs
from accessflow.plans.inputs import Inputs
from accessflow.session import new_run_dir
from accessflow.sources.messages import MESSAGE_SCHEMA, stream_messages_from_files
from accessflow.sources.store import RequestStore
from accessflow.sources.tables import read_status_updates, table_path
from accessflow.streaming import intake as si


# Trigger for continuous fulfilment in production. Every run joins the ride
# table, so it runs far less often than the 10-second intake; a run with
# nothing pending stops after its snapshot.
FULFILMENT_TRIGGER = {"processingTime": "15 minutes"}


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_messages_from_files(spark, table_path(data_dir, "request_messages"))


def request_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the topic, as delivered, copied by a stream."""
    run = new_run_dir(spark, "topic-copy")
    out = os.path.join(run, "records")
    si.run_until_caught_up(si.start_record_copy(_source(spark, data_dir), out,
                                                os.path.join(run, "checkpoint")))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


def stream_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request state written by the continuous intake."""
    run = new_run_dir(spark, "stream-intake")
    store = RequestStore(spark, os.path.join(run, "store"))
    si.run_until_caught_up(si.start_intake(_source(spark, data_dir), store,
                                           os.path.join(run, "checkpoint"), si.AVAILABLE_NOW))
    return store.latest_requests()


def stream_request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records once per log position."""
    run = new_run_dir(spark, "stream-dedup")
    out = os.path.join(run, "records")
    si.run_until_caught_up(si.start_record_copy(si.deduplicated(_source(spark, data_dir)), out,
                                                os.path.join(run, "checkpoint")))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of rejected records per reason."""
    run = new_run_dir(spark, "stream-rejects")
    out = os.path.join(run, "counts")
    si.run_until_caught_up(si.start_latest_values(si.reject_counts(_source(spark, data_dir)), out,
                                                  os.path.join(run, "checkpoint")))
    return si.read_latest_values(spark, out, ["reason"], ["messages"],
                                 "reason STRING, messages BIGINT")


def stream_requests_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of accepted records per UTC hour and role."""
    run = new_run_dir(spark, "stream-hourly")
    out = os.path.join(run, "counts")
    si.run_until_caught_up(si.start_latest_values(si.requests_per_hour(_source(spark, data_dir)), out,
                                                  os.path.join(run, "checkpoint")))
    return si.read_latest_values(spark, out, ["window_start", "role"], ["requests"],
                                 "window_start TIMESTAMP, role STRING, requests BIGINT")


def stream_pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open requests per served role, from the compacted state that the intake keeps current."""
    run = new_run_dir(spark, "stream-backlog")
    store = RequestStore(spark, os.path.join(run, "store"))
    store.append_status_writes(read_status_updates(spark, data_dir))
    si.run_until_caught_up(si.start_intake(_source(spark, data_dir), store,
                                           os.path.join(run, "checkpoint"), si.AVAILABLE_NOW,
                                           after_batch=si.refreshing(store)))
    return pending_request_count(pending_requests(store.state()))


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records earlier in time than a lower offset of the same log partition."""
    run = new_run_dir(spark, "stream-late")
    out = os.path.join(run, "times")
    si.run_until_caught_up(si.start_record_copy(si.record_times(_source(spark, data_dir)), out,
                                                os.path.join(run, "checkpoint")))
    times = spark.read.schema("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP").parquet(out)
    return late_records(times.distinct()).select("partition", "offset", "timestamp", "lag_seconds")


def stream_continuous_fulfilment(spark: SparkSession, data_dir: str,
                                 trigger: dict | None = None) -> DataFrame:
    """Intake plus fulfilment of both roles after every batch.

    Each batch is taken into the store, then every request that is pending in
    the store's state is exported, delivered and completed, so a request is
    answered within one trigger interval of its arrival (``FULFILMENT_TRIGGER``
    in production, where the call runs until the query is stopped; by default
    it runs until caught up). Returns the completions written, with the role
    they answered.
    """
    run = new_run_dir(spark, "stream-fulfilment")
    store = RequestStore(spark, os.path.join(run, "store"))
    inp = Inputs(spark, data_dir, store=store)
    store.append_status_writes(inp.status_updates)

    def deliver(_batch: DataFrame, _batch_id: int) -> None:
        store.refresh()
        state = store.state()
        for role in ("client", "driver"):
            export_jobs.fulfil_role(spark, inp, role, store, state)

    si.run_until_caught_up(si.start_intake(_source(spark, data_dir), store,
                                           os.path.join(run, "checkpoint"),
                                           trigger or si.AVAILABLE_NOW, after_batch=deliver))
    return (store.completions().join(store.state().select("rowkey", "role"), "rowkey", "left")
            .select("rowkey", "role", "status", "written_at"))
