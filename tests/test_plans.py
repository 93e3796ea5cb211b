"""Physical plans of the headline exports: no Python, no nested loops, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from accessflow.plans import export_jobs as xj
from accessflow.plans import request_jobs as rj


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [xj.client_export, xj.driver_export, xj.driver_export_date_bounds,
                                 rj.request_state_scan, rj.request_validate])
def test_no_python_or_nested_loops(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_ride_scan_reads_only_needed_columns(spark, sf01):
    text = plan_text(xj.client_export(spark, sf01))
    blocks = text.split("\n\n")
    ride_scans = [b for b in blocks if "Scan parquet" in b and "ride.parquet" in b]
    assert ride_scans
    for block in ride_scans:
        schema = [line for line in block.splitlines() if line.startswith("ReadSchema")][0]
        assert "driverID" not in schema, schema
        assert "PushedFilters: [IsNotNull(clientID)]" in block


def test_period_join_uses_the_month_bucket_as_a_key(spark, sf01):
    text = plan_text(xj.driver_export(spark, sf01))
    keys = [line for line in text.splitlines() if line.startswith("Left keys")]
    assert any("_r_bucket" in line and "driverID" in line for line in keys), keys


def test_cars_join_periods_not_rides(spark, sf01):
    text = plan_text(xj.driver_export(spark, sf01))
    keyed = [block for block in text.split("\n\n") if "AS _car_key" in block]
    assert keyed
    assert not any("amount" in block for block in keyed), keyed
