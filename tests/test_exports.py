"""Exports on small made-up tables: bag semantics, skew-safe joins and configured chains."""

from __future__ import annotations

from collections import Counter

from accessflow.operators import export as ex
from accessflow.plans import exports as xp
from accessflow.plans.inputs import Inputs
from accessflow.plans.specs import CLIENT_SPEC, DRIVER_DATE_BOUNDS_SPEC, DRIVER_SPEC
from accessflow.sources.tables import BUSINESS_SCHEMAS, BusinessTables
from test_plans import plan_text

# Made-up people and rides; example.com addresses only.
CLIENTS = [("0000000007", "c7@example.com", "Ozols ", "Anna"),
           ("0000000008", None, "Liepa", "Juris"),
           ("0000000009", "c9@example.com", "Kalns", None),
           ("0000000009", "c9b@example.com", "Kalns", "Eva"),
           ("0000000010", "shared@example.com", "Berzs", "Ilze"),
           ("0000000011", "shared@example.com", "Egle", "Maris")]
DRIVERS = [("9000000001", "fleet@example.com", "Fleet", "Fleet", "14/03/94", "14/03/04"),
           ("9000000002", "d2@example.com", "Priede", "Karlis", None, "01/01/2030")]
RIDES = [("9000000001", "0000000009", 20, "10.5", 4.5, "2020-01-01 08:00:00", "2020-01-01 08:04:00"),
         ("9000000001", "0000000009", 20, "10.5", 4.5, "2020-01-01 08:00:00", "2020-01-01 08:04:00"),
         ("9000000001", "0000000011", None, "", float("nan"), "2021-06-30 08:00:00", "2021-06-30 09:00:00"),
         ("9000000002", "0000000010", 3, None, None, "2020-05-05 10:00:00", None),
         (None, "0000000008", 9, "1.0", 1.0, "2022-01-01 10:00:00", "2022-01-01 10:01:00"),
         ("9000000001", None, 1, "1.0", 1.0, "2023-01-01 10:00:00", "2023-01-01T10:01:00")]
CARS = [("0000000001", "KT-0001", "sedan", 4, "north", "red", "LV"),
        ("0000000001", "kt 0001", "Sedan ", None, None, "red", "LV"),
        ("0000000002", "KT-0002", "van", 8, "south", "blue", "LT")]
MAPPING = [("0000000001", "9000000001", "2019-01-01", "2021-06-30"),
           ("0000000002", "9000000001", "2021-01-01", "2022-12-31"),
           ("0000000003", "9000000001", "2021-01-01", "2022-12-31"),
           ("0000000002", "9000000002", "2021-01-01", "2019-01-01")]
PENDING = [("0000000007", "client"), ("0000000008", "client"), ("0000000009", "client"),
           ("0000000010", "client"), ("0000000011", "client"), ("0000000099", "client"),
           ("9000000001", "driver"), ("9000000002", "driver")]


def tables(spark) -> BusinessTables:
    data = {"client": CLIENTS, "driver": DRIVERS, "ride": RIDES, "cars": CARS,
            "driver_cars_mapping": MAPPING}
    return BusinessTables(**{n: spark.createDataFrame(rows, BUSINESS_SCHEMAS[n]).alias(n)
                             for n, rows in data.items()})


def pending(spark, role):
    rows = [(k, k, r, "new", "2024-01-01 00:00:00", None, 0, i)
            for i, (k, r) in enumerate(PENDING) if r == role]
    return spark.createDataFrame(rows, "rowkey string, customerId string, role string, status string, "
                                       "requestDateTime string, msg_timestamp timestamp, "
                                       "msg_partition int, msg_offset bigint")


def bag(df):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.collect())


def test_client_export_bag_semantics(spark):
    out = xp.client_export(tables(spark), pending(spark, "client"))
    assert out.columns == ["clientID", "first_name", "second_name", "email", *ex.RIDE_COLUMNS]
    per_client = Counter(r["clientID"] for r in out.collect())
    # two client rows for 9 times two equal rides; 7 and 8 keep one null row; 99 is unknown
    assert per_client == {"0000000009": 4, "0000000007": 1, "0000000008": 1,
                          "0000000010": 1, "0000000011": 1}
    none_row = [r for r in out.collect() if r["clientID"] == "0000000007"][0]
    assert none_row["amount"] is None and none_row["second_name"] == "Ozols "


def test_driver_export_periods_and_cars(spark):
    out = xp.driver_export(tables(spark), pending(spark, "driver"))
    assert len(out.columns) == 21 and out.columns[14] == "cars_carID"
    rows = out.collect()
    on_last_day = [r for r in rows if r["ride_start_time"] == "2021-06-30 09:00:00"]
    # the last day of car 1's period does not match under string comparison; cars 2 and 3 overlap
    assert sorted(r["carID"] for r in on_last_day) == ["0000000002", "0000000003"]
    assert [r["cars_carID"] for r in on_last_day if r["carID"] == "0000000003"] == [None]
    twice = [r for r in rows if r["ride_start_time"] == "2020-01-01 08:04:00"]
    assert len(twice) == 4  # two equal rides times two cars rows with id 1
    reversed_period = [r for r in rows if r["driverID"] == "9000000002"]
    assert len(reversed_period) == 1 and reversed_period[0]["carID"] is None


def test_tuned_plans_equal_configured_chains(spark):
    t = tables(spark)
    for spec, tuned, compare in ((CLIENT_SPEC, xp.client_export, None),
                                 (DRIVER_SPEC, xp.driver_export, "string"),
                                 (DRIVER_DATE_BOUNDS_SPEC, xp.driver_export, "date")):
        p = pending(spark, spec.role)
        subjects = getattr(t, spec.subject_table)
        start = ex.subject_request_join(subjects, p, spec.key)
        chained = ex.run_join_chain(start, spec.subject_table, t.by_name(), spec.steps)
        fast = tuned(t, p) if compare is None else tuned(t, p, compare=compare)
        assert chained.columns == fast.columns
        assert bag(chained) == bag(fast)


def test_attach_many_equals_left_join(spark):
    t = tables(spark)
    subjects = t.client.select("clientID", "email")
    facts = t.ride.select("clientID", "amount")
    fast = ex.attach_many(subjects, facts, "clientID")
    plain = subjects.join(facts, "clientID", "left")
    assert bag(fast.select(*plain.columns)) == bag(plain)


def test_chain_without_steps_returns_start(spark):
    start = tables(spark).client
    assert bag(ex.run_join_chain(start, "client", {}, ())) == bag(start)


def test_missing_contact_columns_fail_before_writing(spark):
    out = xp.client_export(tables(spark), pending(spark, "client")).drop("email")
    try:
        ex.require_columns(out, ["clientID", *ex.CONTACT_COLUMNS])
    except ValueError as err:
        assert "email" in str(err)
    else:
        raise AssertionError("missing column not reported")


def test_sf0001_exports_through_inputs(spark, sf001):
    inp = Inputs(spark, sf001)
    client = xp.client_export(inp.tables, inp.pending_of("client"))
    chained = ex.run_join_chain(xp.client_request_join(inp.tables, inp.pending_of("client")),
                                "client", inp.tables.by_name(), CLIENT_SPEC.steps)
    assert bag(client) == bag(chained)


def test_whole_spec_equals_tuned_exports(spark, sf001):
    inp = Inputs(spark, sf001)
    state = inp.state()
    for spec, tuned in ((CLIENT_SPEC, xp.client_export), (DRIVER_SPEC, xp.driver_export)):
        by_spec = xp.export_from_spec(spec, inp.tables, state)
        fast = tuned(inp.tables, inp.pending_of(spec.role))
        assert by_spec.columns == fast.columns
        assert bag(by_spec) == bag(fast)


def test_chain_joins_many_rows_once(spark):
    t = tables(spark)
    chained = ex.run_join_chain(t.client, "client", t.by_name(), CLIENT_SPEC.steps)
    # All rides pass one join only; the subjects without any are found from distinct ids.
    assert plan_text(chained).count("Join type: Inner") == 1
