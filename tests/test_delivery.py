"""Fulfilment: delivered files, letters, completions, reruns and resumption."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from accessflow.operators import delivery as dl
from accessflow.operators.export import JoinStep
from accessflow.operators.state import with_later_writes
from accessflow.plans import exports as xp
from accessflow.plans import fulfilment as ff
from accessflow.plans.inputs import Inputs
from accessflow.plans.specs import LARGE_RIDES_SPEC, large_ride_steps
from accessflow.session import new_run_dir
from accessflow.sources.store import RequestStore, completion_rows

from test_exports import bag, pending, tables


def test_letters_use_names_and_empty_text_for_null(spark):
    export = xp.client_export(tables(spark), pending(spark, "client"))
    letters = {r["clientID"] + r["email"]: r for r in
               dl.recipient_letters(dl.recipient_names(export, "clientID"), "clientID").collect()}
    anna = letters["0000000007c7@example.com"]["letter"]
    assert anna.splitlines()[0] == "Dear Anna Ozols ,"
    nameless = letters["0000000009c9@example.com"]["letter"]
    assert nameless.splitlines()[0] == "Dear  Kalns," and "null" not in nameless
    assert "attached" in anna and "contact" in anna


def test_recipients_keep_shared_addresses_apart_and_skip_null(spark):
    export = xp.client_export(tables(spark), pending(spark, "client"))
    rec = sorted(tuple(r) for r in dl.recipients(export, "clientID").collect())
    assert ("0000000010", "shared@example.com") in rec and ("0000000011", "shared@example.com") in rec
    assert all(r[0] != "0000000008" for r in rec)


def test_bundles_sorted_with_nulls_first(spark):
    export = xp.client_export(tables(spark), pending(spark, "client"))
    bundles = {r["clientID"] + r["email"]: r
               for r in dl.recipient_bundles(export, "clientID", ["amount", "duration"]).collect()}
    assert bundles["0000000007c7@example.com"]["rows"] == 1
    assert bundles["0000000007c7@example.com"]["rides"][0]["amount"] is None


def test_records_round_trip_exactly(spark):
    export = xp.client_export(tables(spark), pending(spark, "client"))
    run = new_run_dir(spark, "test-delivery")
    ff.write_records(export, "clientID", os.path.join(run, "records"))
    ff.write_letters(export, "clientID", os.path.join(run, "letters"))
    back = ff.read_records(spark, os.path.join(run, "records"), ff.record_schema(export))
    addr = ff.read_letters(spark, os.path.join(run, "letters"), "clientID").select(dl.DELIVERY_ID, "email")
    got = back.join(addr, dl.DELIVERY_ID).select("clientID", "email", "amount", "duration",
                                                 "distance", "send_request_time", "ride_start_time")
    want = dl.deliverable(export).select(*got.columns)
    assert bag(got) == bag(want)
    # every record file holds whole recipients only in sorted runs, never another id under an id
    ids = back.groupBy(dl.DELIVERY_ID).agg(F.countDistinct("clientID").alias("n"))
    assert ids.where("n > 1").count() == 0


def test_records_take_little_room(spark):
    rides = spark.range(5000).selectExpr("'0000000007' AS clientID", "'c7@example.com' AS email",
                                         "'Anna' AS first_name", "'Ozols' AS second_name", "int(id % 50) AS amount")
    path = os.path.join(new_run_dir(spark, "test-small-records"), "records")
    ff.write_records(rides, "clientID", path)
    size = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path))
    assert size < 5000 * 20  # as plain text, each record takes more than 100 bytes
    assert ff.read_records(spark, path, "clientID STRING, amount INT").count() == 5000


def test_fulfilment_then_rerun_delivers_nothing(spark, sf001):
    store = RequestStore(spark, new_run_dir(spark, "test-store"))
    inp = Inputs(spark, sf001, store=store)

    def run(stop=False):
        return ff.fulfil(spark, role="client", key="clientID", state=inp.state(),
                         reachable=xp.addressed_keys(inp.tables, "client"),
                         build_export=lambda p: xp.client_export(inp.tables, p), store=store,
                         run_dir=new_run_dir(spark, "test-run"), stop_before_completions=stop)

    expected = {r["rowkey"] for r in dl.completion_markers(
        inp.pending_of("client"), xp.client_export(inp.tables, inp.pending_of("client")),
        "clientID").collect()}
    assert run(stop=True).count() == 0
    first = {r["rowkey"] for r in run().collect()}
    assert first == expected and len(first) > 0
    second_dir = new_run_dir(spark, "test-run")
    second = ff.fulfil(spark, role="client", key="clientID", state=inp.state(),
                     reachable=xp.addressed_keys(inp.tables, "client"),
                       build_export=lambda p: xp.client_export(inp.tables, p), store=store,
                       run_dir=second_dir)
    assert second.count() == 0
    # Requests that can never be served (unknown id, no address) stay pending,
    # so the second run may build an export, but it delivers no row.
    records = os.path.join(second_dir, "records")
    assert not os.path.exists(records) or ff.read_records(
        spark, records, "clientID STRING").count() == 0
    assert sorted(r["rowkey"] for r in store.completions().collect()) == sorted(first)


def test_a_rerun_reads_the_message_log_once_and_completes_the_same_requests(spark, sf001, monkeypatch):
    from accessflow.plans import export_jobs

    read, rows = [], Inputs.request_rows
    monkeypatch.setattr(Inputs, "request_rows", lambda inp: read.append(inp) or rows(inp))
    resumed = export_jobs.fulfilment_resume(spark, sf001)
    assert len(read) == 1
    assert bag(resumed) == bag(export_jobs.client_fulfilment(spark, sf001)) and resumed.count() > 0


def test_later_writes_close_only_the_request_they_answer(spark):
    stored = pending(spark, "client").withColumn("msg_timestamp", F.to_timestamp(F.lit("2024-01-01 00:00:00")))
    answered = stored.where("rowkey IN ('0000000007', '0000000009')")
    older = F.when(F.col("rowkey") == "0000000009", F.col("msg_offset") - 1).otherwise(F.col("msg_offset"))
    now = with_later_writes(stored, completion_rows(answered.withColumn("msg_offset", older)))
    assert {r["rowkey"]: r["status"] for r in now.collect()} == {
        r["rowkey"]: "completed" if r["rowkey"] == "0000000007" else "new" for r in stored.collect()}
    assert bag(with_later_writes(stored, completion_rows(answered.limit(0)))) == bag(stored)


def test_completions_only_for_subjects_with_an_address(spark):
    export = xp.client_export(tables(spark), pending(spark, "client"))
    marks = {r["rowkey"] for r in dl.completion_markers(pending(spark, "client"), export,
                                                        "clientID").collect()}
    assert "0000000008" not in marks and "0000000099" not in marks and "0000000007" in marks


def test_jobs_on_an_empty_topic(spark, sf001, tmp_path):
    from accessflow.plans import export_jobs, request_jobs
    from accessflow.sources.messages import MESSAGE_SCHEMA
    from accessflow.sources.tables import BUSINESS_SCHEMAS, STATUS_UPDATE_SCHEMA
    from accessflow.streaming import jobs as stream_jobs

    data = str(tmp_path / "empty-topic")
    for name in BUSINESS_SCHEMAS:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{data}/request_messages.parquet")
    spark.createDataFrame([], STATUS_UPDATE_SCHEMA).write.parquet(f"{data}/status_updates.parquet")
    counts = {r["role"]: r["pending"] for r in request_jobs.pending_request_count(spark, data).collect()}
    assert counts == {"client": 0, "driver": 0}
    assert {r["requests"] for r in request_jobs.pending_backlog_by_age(spark, data).collect()} == {0}
    assert export_jobs.client_fulfilment(spark, data).count() == 0
    assert export_jobs.client_export(spark, data).count() == 0
    assert stream_jobs.stream_request_intake(spark, data).count() == 0
    assert request_jobs.request_volume_forecast(spark, data).count() == 0
    assert export_jobs.sampled_export_audit(spark, data).count() == 0


def test_fulfilment_logs_counts_only(spark, sf001, caplog):
    import logging

    store = RequestStore(spark, new_run_dir(spark, "test-log-store"))
    inp = Inputs(spark, sf001, store=store)
    with caplog.at_level(logging.INFO, logger="accessflow.plans.fulfilment"):
        ff.fulfil(spark, role="client", key="clientID", state=inp.state(),
                         reachable=xp.addressed_keys(inp.tables, "client"),
                  build_export=lambda p: xp.client_export(inp.tables, p), store=store,
                  run_dir=new_run_dir(spark, "test-log-run"))
    messages = [r.getMessage() for r in caplog.records]
    assert messages and all("@" not in m and "{" not in m for m in messages)


def test_a_spec_is_delivered_once_and_its_contact_columns_stay_out(spark, sf001):
    """The address and names may have other names than usual."""
    steps = (JoinStep("ride", "ride.clientID = client.clientID",
                      ("client.clientID", "client.email", "client.first_name", "client.second_name",
                       "ride.amount"), many=True),)
    spec = replace(LARGE_RIDES_SPEC, steps=steps)
    store = RequestStore(spark, new_run_dir(spark, "test-spec-store"))
    inp = Inputs(spark, sf001, store=store)
    before = {r["rowkey"]: r["status"] for r in inp.state().collect()}
    run_dir = new_run_dir(spark, "test-spec-run")
    delivered = ff.fulfil_spec(spark, spec, inp.tables, inp.state(), store, run_dir)
    rows = delivered.collect()
    export = xp.export_from_spec(spec, inp.tables, Inputs(spark, sf001).state())
    want = {(r["clientID"], r["email"]): r["count"] for r in
            dl.deliverable(export).groupBy("clientID", "email").count().collect()}
    assert {(r["clientID"], r["email"]): r["rows"] for r in rows} == want and want
    records = spark.read.json(os.path.join(run_dir, "records"))
    assert set(records.columns) == {dl.DELIVERY_ID, "clientID", "amount"}
    after = {r["rowkey"]: r["status"] for r in inp.state().collect()}
    served = {client for client, _ in want}
    assert after == {key: "completed" if key in served else status for key, status in before.items()}
    again = ff.fulfil_spec(spark, spec, inp.tables, inp.state(), store, new_run_dir(spark, "test-spec-run"))
    assert again.count() == 0

    # One delivery is read from its own files alone.
    one = max(rows, key=lambda r: r["rows"])
    found = ff.read_delivery(spark, one, "clientID STRING, amount INT")
    assert bag(found) == bag(export.where((F.col("clientID") == one["clientID"]) & (F.col("email") == one["email"]))
                             .select("clientID", "amount"))


def test_a_spec_without_its_contact_columns_fails_before_any_write(spark, sf001, tmp_path):
    inp = Inputs(spark, sf001)
    store, run_dir = RequestStore(spark, str(tmp_path / "store")), str(tmp_path / "run")
    for spec in (replace(LARGE_RIDES_SPEC, steps=large_ride_steps()),
                 replace(LARGE_RIDES_SPEC, contact=("address", "first_name", "second_name"))):
        with pytest.raises(ValueError, match="lacks required columns"):
            ff.fulfil_spec(spark, spec, inp.tables, inp.state(), store, run_dir)
    assert not os.path.exists(run_dir) and not os.path.exists(store.root)
