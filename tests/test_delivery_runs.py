"""Delivery runs against a plain loop over each role's exports. All exports are made up for these tests."""

from __future__ import annotations

import random

import pytest

from accessflow.operators.delivery_runs import plan_runs
from accessflow.plans import export_jobs


def plain_runs(exports, limit):
    runs, state = {}, {}
    for role, at, rows in sorted(exports):
        run, full = state.get(role, (0, limit))
        run, full = (run, full + rows) if full + rows <= limit else (run + 1, rows)
        state[role] = run, full
        runs[role, at] = run
    return runs


@pytest.mark.parametrize("largest", [1, 6, 30])
def test_runs_over_many_blocks_equal_a_plain_loop(spark, largest):
    """Blocks that join an earlier run whole, and exports above the limit."""
    rng = random.Random(largest)
    exports = [(role, at, rng.randint(1, largest)) for role, n in (("client", 150), ("driver", 40)) for at in range(n)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        planned = plan_runs(spark.createDataFrame(exports, "role string, at long, rows long"), ["at"], 20).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["role"], r["at"]): r["run"] for r in planned} == plain_runs(exports, 20)
    assert len(planned) == len(exports)


def test_runs_of_no_exports(spark):
    assert plan_runs(spark.createDataFrame([], "role string, at long, rows long"), ["at"], 20).count() == 0


def test_run_plan_covers_every_addressed_export(spark, sf001):
    plan = export_jobs.delivery_run_plan(spark, sf001).collect()
    exports = [(r["role"], r["subject_id"]) for r in plan]
    clients = export_jobs.client_export(spark, sf001).where("email IS NOT NULL").groupBy("clientID").count().collect()
    assert len(set(exports)) == len(exports)
    assert {r["subject_id"]: r["rows"] for r in plan if r["role"] == "client"} == dict(map(tuple, clients))
