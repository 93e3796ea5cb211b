"""Exports whose rows of one subject lie together, so that a delivery does not move them again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accessflow.operators import delivery as dl
from accessflow.operators.gather import likely_matches
from accessflow.plans import export_jobs
from accessflow.plans import exports as xp
from accessflow.plans import fulfilment as ff
from accessflow.plans.inputs import Inputs
from accessflow.session import new_run_dir
from accessflow.sources.store import RequestStore

from test_exports import bag, pending, tables
from test_plans import plan_text

EXPORTS = [("client", "clientID", xp.client_export, xp.gathered_client_export),
           ("driver", "driverID", xp.driver_export, xp.gathered_driver_export)]


@pytest.fixture
def no_broadcasts(spark):
    """Joins as on large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("role, key, plain, gathered", EXPORTS)
def test_each_subject_is_in_one_partition(spark, sf001, no_broadcasts, role, key, plain, gathered):
    inp = Inputs(spark, sf001)
    export = gathered(inp.tables, inp.pending_of(role))
    assert bag(export) == bag(plain(inp.tables, inp.pending_of(role)))
    placed = export.withColumn("place", F.spark_partition_id()).select(key, "place").distinct().collect()
    assert len(placed) == len({row[key] for row in placed}) > 0


@pytest.mark.parametrize("role, key, plain, gathered", EXPORTS)
def test_busy_subjects_give_the_same_rows(spark, sf001, monkeypatch, role, key, plain, gathered):
    monkeypatch.setattr(xp, "BUSY_RIDES", 20)
    monkeypatch.setattr(xp, "BUSY_PERIODS", 3)
    inp = Inputs(spark, sf001)
    assert bag(gathered(inp.tables, inp.pending_of(role))) == bag(plain(inp.tables, inp.pending_of(role)))
    small, asked = tables(spark), pending(spark, role)
    monkeypatch.setattr(xp, "BUSY_RIDES", 1)
    assert bag(gathered(small, asked)) == bag(plain(small, asked))


def test_likely_matches_keep_every_match_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.col("id").cast("string")).alias("k"))
    keys = rows.where("k % 100 = 7").union(rows.where("k IS NULL").limit(1))
    kept = {row["k"] for row in likely_matches(rows, keys, "k").collect()}
    assert {str(i) for i in range(7, 20_000, 100)} <= kept and None not in kept
    assert len(kept) < 4_000
    assert likely_matches(rows, keys.limit(0), "k").count() == 0


@pytest.mark.parametrize("role", ["client", "driver"])
def test_a_fulfilment_does_not_move_joined_rows_again(spark, sf001, no_broadcasts, monkeypatch, role):
    inp = Inputs(spark, sf001, store=RequestStore(spark, new_run_dir(spark, "test-store")))
    state, moved = inp.pending_snapshot, []
    monkeypatch.setattr(type(state), "repartitionByRange", lambda rows, *_: moved.append(rows.columns) or rows)
    assert export_jobs.fulfil_role(spark, inp, role, inp.store, state).count() > 0
    assert not moved


@pytest.mark.parametrize("role, key, plain, gathered", EXPORTS)
def test_rides_of_busy_subjects_are_read_once_and_stored(spark, sf001, monkeypatch, role, key, plain, gathered):
    monkeypatch.setattr(xp, "BUSY_RIDES", 20)
    inp = Inputs(spark, sf001)
    plan = plan_text(gathered(inp.tables, inp.pending_of(role)))
    assert plan.count("/ride.parquet") == 1  # for the other subjects


@pytest.mark.parametrize("role, key, plain, gathered", EXPORTS)
def test_letters_come_from_the_subjects_not_from_their_rides(spark, monkeypatch, role, key, plain, gathered):
    """Made-up subjects: one without an address, one under two addresses, some without rides."""
    inp = Inputs(spark, "unused", store=RequestStore(spark, new_run_dir(spark, "test-store")))
    inp.tables = tables(spark)
    asked, run_dir, written = pending(spark, role), new_run_dir(spark, "test-run"), []
    write = ff.write_letters
    monkeypatch.setattr(ff, "write_letters", lambda rows, *rest: written.append(rows) or write(rows, *rest))
    export_jobs.fulfil_role(spark, inp, role, inp.store, asked, run_dir=run_dir)
    export = plain(inp.tables, asked)
    letters = ff.read_letters(spark, f"{run_dir}/letters", key).drop(dl.DELIVERY_ID)
    assert bag(letters) == bag(dl.recipient_letters(dl.recipient_names(export, key), key))
    subjects = inp.tables.by_name()[role].join(asked, F.col(key) == F.col("rowkey"), "left_semi")
    assert dl.deliverable(written[0]).count() == dl.deliverable(subjects).count() < dl.deliverable(export).count()
