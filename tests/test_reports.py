"""Reports without a SQL statement: checked against exact or brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from accessflow.operators import audits
from accessflow.plans import export_jobs as xj
from accessflow.plans import request_jobs as rj
from accessflow.plans.inputs import Inputs
from accessflow.plans.oracles import EXPORT_SIZES_SQL

from rowcompare import duckdb_over


@pytest.fixture(scope="module")
def duck(sf01):
    return duckdb_over(sf01)


def test_approx_distinct_within_five_percent(spark, sf01):
    est = {(r["day"], r["role"]): r["subjects_estimate"]
           for r in rj.approx_distinct_requesters(spark, sf01).collect()}
    exact = {(r["day"], r["role"]): r["subjects"]
             for r in rj.daily_request_volume(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v, k


def test_frequent_requesters_bounds(spark, sf01):
    accepted = Inputs(spark, sf01).accepted()
    counts = Counter({r["customerId"]: r["n"] for r in
                      accepted.groupBy("customerId").agg(F.count(F.lit(1)).alias("n")).collect()})
    total = sum(counts.values())
    got = {r["customerId"]: r["messages_estimate"] for r in rj.frequent_requesters(spark, sf01).collect()}
    assert len(got) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * total
        assert counts[k] >= twentieth - 0.002 * total
    for k, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert k in got


def test_export_size_quantiles_rank_error(spark, sf01, duck):
    sizes = defaultdict(list)
    for role, _, rows, _ in duck.sql(EXPORT_SIZES_SQL).fetchall():
        sizes[role].append(rows)
    out = {r["role"]: r for r in xj.approx_export_size_quantiles(spark, sf01).collect()}
    assert out.keys() == sizes.keys()
    for role, values in sizes.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[role][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n), (role, name)


def test_sampled_audit_keeps_whole_clients_and_repeats(spark, sf01):
    first = xj.sampled_export_audit(spark, sf01)
    second = xj.sampled_export_audit(spark, sf01)
    chosen = {r["clientID"] for r in first.select("clientID").distinct().collect()}
    assert chosen == {r["clientID"] for r in second.select("clientID").distinct().collect()}
    export = xj.client_export(spark, sf01)
    total = export.select("clientID").distinct().count()
    assert 1 <= len(chosen) <= 0.01 * total + 4 * (total * 0.01 * 0.99) ** 0.5 + 1
    whole = export.join(first.select("clientID").distinct(), "clientID", "left_semi")
    assert whole.count() == first.count()


def test_sampled_audit_draws_at_least_one_client(spark, sf001):
    assert xj.sampled_export_audit(spark, sf001).select("clientID").distinct().count() >= 1


def test_forecast_covers_four_weeks_per_role(spark, sf01):
    out = rj.request_volume_forecast(spark, sf01).collect()
    per_role = Counter(r["role"] for r in out)
    assert per_role == {"client": 28, "driver": 28}
    assert all(r["forecast_requests"] >= 0 for r in out)


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_addr = defaultdict(list)
    for role, sid, email in rows:
        find((role, sid))
        if email is not None:
            by_addr[email.strip(" \t\r\n").lower()].append((role, sid))
    for nodes in by_addr.values():
        for other in nodes[1:]:
            parent[find(other)] = find(nodes[0])
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        least = min(sid for _, sid in nodes)
        for node in nodes:
            out[node] = (least, len(nodes))
    return out


def test_identity_clusters_match_union_find(spark):
    # Made-up accounts: a chain of three linked through two addresses, case and
    # outer blanks ignored, plus loners and a null address.
    rows = [("client", "0000000003", "a@example.com"), ("client", "0000000005", " A@Example.com\t"),
            ("client", "0000000005", "b@example.com"), ("driver", "9000000001", "B@EXAMPLE.COM"),
            ("driver", "9000000002", "c@example.com"), ("client", "0000000009", None),
            ("client", "0000000009", None), ("driver", "9000000004", "a @example.com")]
    nodes = spark.createDataFrame(rows, "role string, subject_id string, email string")
    got = {(r["role"], r["subject_id"]): (r["cluster_id"], r["size"])
           for r in audits.identity_clusters(nodes).collect()}
    assert got == brute_clusters(rows)


def test_identity_clusters_on_tables(spark, sf01):
    inp = Inputs(spark, sf01)
    t = inp.tables
    rows = ([("client", r[0], r[1]) for r in t.client.select("clientID", "email").collect()]
            + [("driver", r[0], r[1]) for r in t.driver.select("driverID", "email").collect()])
    got = {(r["role"], r["subject_id"]): (r["cluster_id"], r["size"])
           for r in xj.subject_identity_clusters(spark, sf01).collect()}
    assert got == brute_clusters(rows)


def test_setup_loads_once(spark, sf001):
    from accessflow.sources.tables import catalog_table_scan

    counts = {r["table_name"]: r["rows"] for r in xj_tables(spark, sf001)}
    con = duckdb.connect()
    for name, n in counts.items():
        assert n == con.sql(f"SELECT count(*) FROM '{sf001}/{name}.parquet'").fetchall()[0][0]
    cars = catalog_table_scan(spark, "client_data.cars")
    assert cars.select(F.col("cars.carID")).count() == counts["cars"]


def xj_tables(spark, data_dir):
    from accessflow.plans import table_jobs
    return table_jobs.business_tables_setup(spark, data_dir, "client_data").collect()


def test_recipient_bundles_sorted_nulls_first(spark, sf01):
    import math

    cols = ["amount", "duration", "distance", "send_request_time", "ride_start_time"]

    def key(v):
        if v is None:
            return (0, 0)
        if isinstance(v, float) and math.isnan(v):
            return (2, 0)
        return (1, v)

    groups = defaultdict(list)
    for r in xj.client_export(spark, sf01).where("email IS NOT NULL").collect():
        groups[(r["clientID"], r["email"])].append(tuple(r[c] for c in cols))
    got = {(r["clientID"], r["email"]): r for r in xj.recipient_bundles(spark, sf01).collect()}
    assert got.keys() == groups.keys()
    for k, rows in groups.items():
        want = sorted(rows, key=lambda t: tuple(key(x) for x in t))
        have = [tuple(e[c] for c in cols) for e in got[k]["rides"]]
        assert got[k]["rows"] == len(want)
        assert [tuple(key(x) for x in t) for t in have] == [tuple(key(x) for x in t) for t in want]
