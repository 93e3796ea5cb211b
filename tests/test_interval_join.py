"""The bucketed ownership-period join equals the plain range join, on odd strings too."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from accessflow.functions import buckets
from accessflow.operators.export import attach_periods

# Made-up time strings, including malformed ones, to exercise the buckets.
ODD_TIMES = ["2019-05-01 10:00:00", "2019-12-31 23:59:59", "2020-01-01", "2020-01-01 00:00:00",
             "2019-13-01", "2019-00-10", "2019-1-5", "2019-05", "2019-05-3", "2020-02",
             "2021-06-30T08:00:00", "0999-01-01", "9999-12-31", "19/05/2020", "2a19-01-01", "",
             " 2020-01-01", "2020", "202", "x", "2024-02-29 12:00:00", "2019-05-01", None]


def brute_force(rows, periods):
    out = []
    for r in rows:
        hits = [p for p in periods if p[1] == r[0] and r[1] is not None and p[2] is not None
                and p[3] is not None and p[2] <= r[1] <= p[3]]
        if hits:
            out.extend((r[0], r[1], p[0], p[2], p[3]) for p in hits)
        else:
            out.append((r[0], r[1], None, None, None))
    return sorted(out, key=repr)


def test_string_buckets_match_brute_force(spark):
    rng = random.Random(7)
    drivers = ["9000000001", "9000000002"]
    rows = [(rng.choice(drivers), rng.choice(ODD_TIMES)) for _ in range(300)]
    periods = [(f"{i:010d}", rng.choice(drivers), rng.choice(ODD_TIMES), rng.choice(ODD_TIMES))
               for i in range(60)]
    periods += periods[:5]
    rdf = spark.createDataFrame(rows, "driverID string, ride_start_time string")
    pdf = spark.createDataFrame(periods, "carID string, driverID string, belonging_from string, "
                                         "belonging_until string")
    got = sorted((tuple(r) for r in attach_periods(rdf, pdf).collect()), key=repr)
    assert got == brute_force(rows, periods)


def test_month_rank_counts_month_shaped_strings(spark):
    probes = ["0000-00", "2019-01-15", "2019-1", "2019", "2019-", "2019-13", "2019/01", "20", "",
              "a", "/", "9999-99x", "2019-0a", "2019-00", "2024-12-31", " 2019-01", "2019-12"]
    df = spark.createDataFrame([(p,) for p in probes], "p string").select(
        "p", buckets.shaped_strings_below(F.col("p")).alias("below"),
        buckets.shaped_strings_up_to(F.col("p")).alias("upto"))
    shaped = [f"{y:04d}-{m:02d}" for y in range(10000) for m in range(100)]
    for r in df.collect():
        prefix = r["p"][:7]
        assert r["below"] == bisect.bisect_left(shaped, prefix), r["p"]
        assert r["upto"] == bisect.bisect_right(shaped, prefix), r["p"]


def test_date_comparison_matches_last_day(spark):
    rows = [("9", "2020-03-31 18:00:00"), ("9", "2020-04-01 00:00:00"), ("9", "2020-13-01 00:00:00")]
    periods = [("c1", "9", "2020-01-01", "2020-03-31"), ("c2", "9", "2020-04-01", "2020-02-01")]
    rdf = spark.createDataFrame(rows, "driverID string, ride_start_time string")
    pdf = spark.createDataFrame(periods, "carID string, driverID string, belonging_from string, "
                                         "belonging_until string")
    by_string = {r["ride_start_time"]: r["carID"] for r in attach_periods(rdf, pdf).collect()}
    by_date = {r["ride_start_time"]: r["carID"]
               for r in attach_periods(rdf, pdf, compare="date").collect()}
    assert by_string["2020-03-31 18:00:00"] is None
    assert by_date["2020-03-31 18:00:00"] == "c1"
    assert by_date["2020-04-01 00:00:00"] is None and by_date["2020-13-01 00:00:00"] is None


def test_overlapping_periods_match_brute_force(spark):
    from accessflow.operators.audits import overlapping_periods

    rng = random.Random(11)
    drivers = ["9000000001", "9000000002"]
    rows = [(f"{rng.randrange(6):010d}", rng.choice(drivers), rng.choice(ODD_TIMES),
             rng.choice(ODD_TIMES)) for _ in range(80)]
    rows += rows[:6]
    df = spark.createDataFrame(rows, "carID string, driverID string, belonging_from string, "
                                     "belonging_until string")
    usable = sorted({r for r in rows if r[2] is not None and r[3] is not None and r[2] <= r[3]})
    want = []
    for x in usable:
        for y in usable:
            if x[1] == y[1] and (x[2], x[3], x[0]) < (y[2], y[3], y[0]) \
                    and x[2] <= y[3] and y[2] <= x[3]:
                want.append((x[1], x[0], x[2], x[3], y[0], y[2], y[3]))
    got = [tuple(r) for r in overlapping_periods(df).collect()]
    assert sorted(got) == sorted(want)


def test_open_ended_periods_take_no_more_buckets_than_there_are_months(spark):
    from accessflow.functions import buckets

    rides = spark.createDataFrame([("d", f"2024-{m:02d}-10 08:00:00") for m in (1, 2, 3)],
                                  "driverID string, ride_start_time string")
    periods = spark.createDataFrame([("d", f"c{i}", "2024-02-01", "9999-12-31") for i in range(50)],
                                    "driverID string, carID string, belonging_from string, belonging_until string")
    months = buckets.month_span(rides, buckets.string_month_bucket(F.col("ride_start_time")))
    spans = buckets.with_period_buckets(
        periods, buckets.string_period_ranks(F.col("belonging_from"), F.col("belonging_until")),
        "bucket", catch_all=True, months=months)
    assert spans.count() <= 50 * 4
    assert attach_periods(rides, periods).where("carID IS NOT NULL").count() == 100
