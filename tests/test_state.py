"""Request state: latest per key, status writes, replays, reopening and the pending filter."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from accessflow.operators import state as st
from accessflow.session import new_run_dir
from accessflow.sources.store import RequestStore, completion_rows


def t(hour: int) -> datetime:
    return datetime(2024, 3, 1, hour, tzinfo=timezone.utc)


def rows(spark, items):
    data = [(k, k, role, status, rdt, ts, p, o) for k, role, status, rdt, ts, p, o in items]
    return spark.createDataFrame(data, st.REQUEST_ROW_SCHEMA)


def writes(spark, items):
    return spark.createDataFrame(items, st.WRITE_SCHEMA)


def state_of(spark, req, wr):
    return {r["rowkey"]: r.asDict() for r in st.request_state(req, wr).collect()}


R1 = ("0000000042", "client", "new", "2024-03-01 10:00:00", t(1), 0, 10)
R2 = ("0000000042", "client", "new", "2020-01-01 00:00:00", t(3), 1, 5)


def answer(spark, request, hour):
    req = rows(spark, [request])
    return st.normalize_writes(completion_rows(req, F.lit(t(hour))))


def test_newer_message_wins_even_with_older_request_time(spark):
    s = state_of(spark, rows(spark, [R1, R2]), writes(spark, []))
    assert s["0000000042"]["msg_offset"] == 5 and s["0000000042"]["status"] == "new"


def test_completion_keeps_other_fields(spark):
    s = state_of(spark, rows(spark, [R1]), answer(spark, R1, 2))
    row = s["0000000042"]
    assert row["status"] == "completed" and row["requestDateTime"] == R1[3] and row["role"] == "client"


def test_replayed_request_stays_completed(spark):
    s = state_of(spark, rows(spark, [R1, R1]), answer(spark, R1, 2))
    assert s["0000000042"]["status"] == "completed"


def test_newer_request_reopens(spark):
    s = state_of(spark, rows(spark, [R1, R2]), answer(spark, R1, 2))
    assert s["0000000042"]["status"] == "new" and s["0000000042"]["msg_offset"] == 5


def test_completion_of_older_request_written_late_does_not_close_newer(spark):
    s = state_of(spark, rows(spark, [R1, R2]), answer(spark, R1, 9))
    assert s["0000000042"]["status"] == "new"


def test_external_write_rule_and_write_only_keys(spark):
    ext = writes(spark, [("0000000042", "completed", t(2), None, None, None),
                         ("0000000042", "completed", t(2), None, None, None),
                         ("0000000077", "completed", t(1), None, None, None)])
    s = state_of(spark, rows(spark, [R1]), ext)
    assert s["0000000042"]["status"] == "completed"
    assert s["0000000077"]["customerId"] is None and s["0000000077"]["status"] == "completed"
    s = state_of(spark, rows(spark, [R1, R2]), ext)
    assert s["0000000042"]["status"] == "new"


def test_write_at_the_message_time_takes_effect(spark):
    ext = writes(spark, [("0000000042", "completed", t(1), None, None, None)])
    assert state_of(spark, rows(spark, [R1]), ext)["0000000042"]["status"] == "completed"


def test_pending_filter_applies_after_latest_per_key(spark):
    newer_completed = ("0000000042", "client", "completed", "x", t(5), 0, 11)
    odd = [("1", "Client", "new", "x", t(1), 0, 1), ("2", "client", "New", "x", t(1), 0, 2),
           ("3", None, "new", "x", t(1), 0, 3), ("4", "driver", "new", None, t(1), 0, 4)]
    req = rows(spark, [R1, newer_completed, *odd])
    pending = st.pending_requests(st.request_state(req, writes(spark, [])))
    assert sorted(r["rowkey"] for r in pending.collect()) == ["4"]
    counts = {r["role"]: r["pending"] for r in st.pending_request_count(pending).collect()}
    assert counts == {"client": 0, "driver": 1}


def test_status_update_view_only_for_written_keys(spark):
    ext = writes(spark, [("0000000042", "completed", t(0), None, None, None),
                         ("0000000099", "completed", t(4), None, None, None)])
    out = {r["rowkey"]: r for r in st.status_update_view(rows(spark, [R1]), ext).collect()}
    assert set(out) == {"0000000042", "0000000099"}
    assert out["0000000042"]["status"] == "new" and out["0000000042"]["updated_at"] is None
    assert out["0000000099"]["updated_at"] is not None


def test_newer_message_replaces_whole_row_nulls_included(spark):
    newer = ("0000000042", None, None, None, t(4), 0, 12)
    s = state_of(spark, rows(spark, [R1, newer]), writes(spark, []))
    row = s["0000000042"]
    assert (row["role"], row["status"], row["requestDateTime"]) == (None, None, None)


def test_role_is_not_part_of_the_key(spark):
    as_client = ("9000000007", "client", "new", "x", t(1), 0, 1)
    as_driver = ("9000000007", "driver", "new", "y", t(2), 1, 1)
    s = state_of(spark, rows(spark, [as_client, as_driver]), writes(spark, []))
    assert len(s) == 1 and s["9000000007"]["role"] == "driver"


def test_state_is_the_same_however_the_records_arrive(spark):
    """Late messages, early status writes, repeated runs; later runs leave the old history alone."""
    import random

    keys = [f"{i:010d}" for i in range(60)]
    rng = random.Random(11)
    req = [(rng.choice(keys), rng.choice(["client", "driver"]), rng.choice(["new", "cancelled", None]), "x",
            t(rng.randrange(24)), rng.randrange(3), i) for i in range(300)]
    wr = [(rng.choice(keys + ["0000000999"]), "completed", t(rng.randrange(24)), None, None, None)
          for _ in range(80)]
    wr += [(k, "completed", t(23), ts, p, o) for k, _, _, _, ts, p, o in req[:20]]
    want = state_of(spark, rows(spark, req), writes(spark, wr))
    for seed in range(2):
        rng.shuffle(req), rng.shuffle(wr)
        store = RequestStore(spark, new_run_dir(spark, "test-refresh"), keys_per_file=8)
        for part in range(3):
            store.append_requests(rows(spark, req[part::3]))
            store.append_status_writes(writes(spark, wr[part::3]))
            assert {r["rowkey"]: r.asDict() for r in store.state().collect()} == state_of(
                spark, rows(spark, sum((req[i::3] for i in range(part + 1)), [])),
                writes(spark, sum((wr[i::3] for i in range(part + 1)), [])))
            store.refresh()
        old = set(store.request_rows().inputFiles())
        assert {r["rowkey"]: r.asDict() for r in store.state().collect()} == want
        assert not old & set(store.state().inputFiles())
        version = store.state_table.newest().number
        store.refresh()
        assert store.state_table.newest().number == version
        store.append_requests(rows(spark, req[:5]))
        new = set(store.request_rows().inputFiles()) - old
        assert new <= set(store.state().inputFiles()) and not old & set(store.state().inputFiles())
        store.refresh()
        assert {r["rowkey"]: r.asDict() for r in store.state().collect()} == want


def test_lookup_reads_only_files_that_may_hold_a_key(spark):
    keys = [f"{i:010d}" for i in range(100)]
    store = RequestStore(spark, new_run_dir(spark, "test-lookup"), keys_per_file=10)
    listed = spark.createDataFrame([("0000000003",), ("0000000003",), ("3",), (None,), ("0000000055",),
                                    ("9999999999",), (" 0000000003",)], "rowkey string")
    assert store.lookup(listed).count() == 0
    store.append_requests(rows(spark, [(k, "client", "new", "x", t(1), 0, i) for i, k in enumerate(keys)]))
    store.refresh()
    found = store.lookup(listed)
    assert sorted(r["rowkey"] for r in found.collect()) == ["0000000003", "0000000055"]
    whole = {r["rowkey"]: r for r in store.state().collect()}
    assert all(whole[r["rowkey"]] == r for r in found.collect())
    assert len(store.state_table.newest().ranges) >= 10 and len(found.inputFiles()) == 2
    store.append_requests(rows(spark, [("0000000003", "driver", "new", "y", t(5), 0, 7)]))
    assert {r["rowkey"]: r["role"] for r in store.lookup(listed).collect()} == {
        "0000000003": "driver", "0000000055": "client"}
