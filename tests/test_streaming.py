"""Streaming intake equals the batch intake for any split into files and batches."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from accessflow.operators import intake, state
from accessflow.plans.request_jobs import run_batch_intake
from accessflow.session import new_run_dir
from accessflow.sources.messages import MESSAGE_SCHEMA, stream_messages_from_files
from accessflow.sources.store import RequestStore
from accessflow.streaming import intake as si

from rowcompare import normalized_rows


def made_up_records(seed: int, n: int = 120):
    """Made-up request records: repeated senders, copies, late records and junk."""
    rng = random.Random(seed)
    base = datetime(2024, 5, 1, tzinfo=timezone.utc)
    rows = []
    offsets = {0: 100, 1: 200}
    for _ in range(n):
        part = rng.randrange(2)
        offsets[part] += rng.randrange(1, 3)
        ts = base + timedelta(minutes=offsets[part] - rng.choice([0, 0, 0, 90]))
        cid = f"{rng.randrange(8):010d}"
        kind = rng.random()
        if kind < 0.75:
            value = json.dumps({"customerId": cid, "role": rng.choice(["client", "driver", None]),
                                "status": rng.choice(["new", "new", "completed"]),
                                "requestDateTime": ts.strftime("%Y-%m-%d %H:%M:%S")})
        else:
            value = rng.choice([None, "", "[1]", "{}", '{"customerId": 1}', "not json"])
        rows.append((None, value, "gdpr_requests", part, offsets[part], ts, 0))
    rows += rng.sample(rows, 10)  # records delivered twice
    return rows


@pytest.mark.parametrize("seed,files", [(1, 1), (2, 3), (3, 7)])
def test_stream_equals_batch_for_any_split(spark, seed, files):
    rows = made_up_records(seed)
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    run = new_run_dir(spark, "test-stream")
    landing = os.path.join(run, "landing")
    df.repartition(files).write.parquet(landing)
    store = RequestStore(spark, os.path.join(run, "store"))
    source = stream_messages_from_files(spark, landing, max_files_per_trigger=1)
    si.run_until_caught_up(si.start_intake(source, store, os.path.join(run, "ck"), si.AVAILABLE_NOW))
    batch = state.latest_request_per_key(state.request_rows(intake.request_keying(
        intake.accepted_messages(df))))
    assert normalized_rows(store.latest_requests().collect()) == normalized_rows(batch.collect())
    rejected = {(r["partition"], r["offset"]) for r in store.rejects().collect()}
    accepted = {(r["partition"], r["offset"]) for r in intake.request_validate(df).collect()}
    assert not rejected & accepted
    assert len(rejected) + len(accepted) == df.select("partition", "offset").distinct().count()


def test_replayed_batch_changes_nothing(spark):
    df = spark.createDataFrame(made_up_records(9), MESSAGE_SCHEMA)
    store = RequestStore(spark, new_run_dir(spark, "test-replay"))
    run_batch_intake(df, store)
    before = normalized_rows(store.latest_requests().collect())
    rejects_before = store.rejects().count()
    run_batch_intake(df, store)
    assert normalized_rows(store.latest_requests().collect()) == before
    assert store.rejects().count() == rejects_before


def test_hourly_counts_keep_late_records(spark):
    rows = made_up_records(5)
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    run = new_run_dir(spark, "test-hourly")
    landing = os.path.join(run, "landing")
    df.repartition(3).write.parquet(landing)
    out = os.path.join(run, "counts")
    source = stream_messages_from_files(spark, landing, max_files_per_trigger=1)
    si.run_until_caught_up(si.start_latest_values(si.requests_per_hour(source), out,
                                                  os.path.join(run, "ck")))
    got = si.read_latest_values(spark, out, ["window_start", "role"], ["requests"],
                                "window_start TIMESTAMP, role STRING, requests BIGINT")
    want = (intake.request_validate(df)
            .groupBy(F.date_trunc("hour", "timestamp").alias("window_start"), "role")
            .agg(F.count(F.lit(1)).alias("requests")))
    assert normalized_rows(got.collect()) == normalized_rows(want.select(*got.columns).collect())


def test_exports_can_read_requests_from_the_intake_store(spark, sf001):
    from accessflow.plans import exports as xp
    from accessflow.plans.inputs import Inputs

    store = RequestStore(spark, new_run_dir(spark, "test-store-read"))
    raw = Inputs(spark, sf001)
    run_batch_intake(raw.messages, store)
    stored = Inputs(spark, sf001, store=store, requests_from_store=True)
    a = xp.client_export(raw.tables, raw.pending_of("client"))
    b = xp.client_export(stored.tables, stored.pending_of("client"))
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())


def test_files_in_shuffled_offset_order_lose_nothing(spark):
    """Made-up records, dealt over files so that low offsets arrive after high ones."""
    from accessflow.operators.log_order import late_records

    df = spark.createDataFrame(made_up_records(13), MESSAGE_SCHEMA)
    run = new_run_dir(spark, "test-shuffled")
    landing = os.path.join(run, "landing")
    df.orderBy(F.xxhash64("offset", "partition")).repartition(4).write.parquet(landing)
    source = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    store = RequestStore(spark, os.path.join(run, "store"))
    si.run_until_caught_up(si.start_intake(source, store, os.path.join(run, "ck"), si.AVAILABLE_NOW))
    position = ["topic", "partition", "offset"]
    kept = store.request_rows().select("msg_partition", "msg_offset").distinct().count()
    assert kept + store.rejects().count() == df.dropDuplicates(position).count()

    out = os.path.join(run, "times")
    si.run_until_caught_up(si.start_record_copy(si.record_times(source), out, os.path.join(run, "ck2")))
    times = spark.read.schema("topic string, partition int, offset long, timestamp timestamp").parquet(out)
    want = late_records(df.dropDuplicates(position))
    assert normalized_rows(late_records(times.distinct()).collect()) == normalized_rows(want.collect())


def test_continuous_fulfilment_completes_what_a_cycle_completes(spark, sf001):
    from accessflow.plans import export_jobs
    from accessflow.streaming import jobs as stream_jobs

    streamed = {(r["rowkey"], r["role"]) for r in
                stream_jobs.stream_continuous_fulfilment(spark, sf001).collect()}
    cycle = {(r["rowkey"], r["role"]) for r in export_jobs.fulfilment_cycle(spark, sf001).collect()}
    assert streamed == cycle and streamed
