"""Strict request parsing: the parser cases and every reject reason."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accessflow.functions.request_json import REQUEST_FIELDS
from accessflow.operators import intake

GOOD = '{"customerId": "0000000042", "role": "client", "status": "new", "requestDateTime": "2024-01-02 09:30:00"}'


def records(spark, values):
    rows = [(None, v, "gdpr_requests", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, "
                                     "offset bigint, timestamp timestamp, timestampType int")
    return df.withColumn("timestamp", F.timestamp_micros(F.col("offset") * 1_000_000))


def reasons(spark, values):
    out = intake.classify(records(spark, values)).orderBy("offset").collect()
    return [r["reason"] for r in out]


def test_one_valid_message(spark):
    out = intake.request_validate(records(spark, [GOOD])).collect()
    assert len(out) == 1
    assert out[0]["customerId"] == "0000000042" and out[0]["requestDateTime"] == "2024-01-02 09:30:00"


def test_plain_text_gives_no_rows_and_same_schema(spark):
    good = intake.request_validate(records(spark, [GOOD]))
    bad = intake.request_validate(records(spark, ["this is not json"]))
    assert bad.count() == 0
    assert bad.schema == good.schema


def test_four_valid_messages(spark):
    values = [GOOD.replace("42", str(40 + i)) for i in range(4)]
    assert intake.request_validate(records(spark, values)).count() == 4


def test_three_valid_and_one_plain_text(spark):
    values = [GOOD.replace("42", str(40 + i)) for i in range(3)] + ["plain text"]
    assert intake.request_validate(records(spark, values)).count() == 3


@pytest.mark.parametrize("value", [
    '{"customerId": "1", "role": "client", "status": "new", "requestDateTime": "x", "extra": [1, {"a": 2}]}',
    '  \n {"customerId": "1", "role": "client", "status": "new", "requestDateTime": "x"}\t ',
    '{"customerId": "1", "role": null, "status": null, "requestDateTime": null}',
    '{"requestDateTime": "x", "status": "new", "role": "driver", "customerId": "1"}',
])
def test_accepted(spark, value):
    assert reasons(spark, [value]) == [None]


@pytest.mark.parametrize("value,reason", [
    (None, "null_payload"),
    ("", "malformed"),
    ("   ", "malformed"),
    ("{'customerId': '1', 'role': 'client', 'status': 'new', 'requestDateTime': 'x'}", "malformed"),
    (GOOD + " trailing", "malformed"),
    (GOOD + GOOD, "malformed"),
    (GOOD + "]", "malformed"),
    (GOOD + "] junk", "malformed"),
    (GOOD + "],{}", "malformed"),
    (GOOD + "][1", "malformed"),
    (GOOD + ',"x"]', "malformed"),
    (GOOD + ",1", "malformed"),
    (GOOD + "," + GOOD, "malformed"),
    (GOOD + ",null", "malformed"),
    ('{"customerId": "1", "customerId": "2", "role": "c", "status": "n", "requestDateTime": "x"}', "malformed"),
    ("[1]", "not_object"),
    ("42", "not_object"),
    ("null", "not_object"),
    ('"text"', "not_object"),
    ("true", "not_object"),
    ("{}", "missing_field"),
    ('{"CustomerId": "1", "role": "c", "status": "n", "requestDateTime": "x"}', "missing_field"),
    ('{"customerId": "1", "role": "c", "status": "n"}', "missing_field"),
    ('{"customerId": 7, "role": "c", "status": "n", "requestDateTime": "x"}', "wrong_type"),
    ('{"customerId": "7", "role": {"a": 1}, "status": "n", "requestDateTime": "x"}', "wrong_type"),
    ('{"customerId": "7", "role": "c", "status": ["n"], "requestDateTime": "x"}', "wrong_type"),
    ('{"customerId": null, "role": "c", "status": "n", "requestDateTime": "x"}', "null_id"),
    ('{"customerId": "", "role": "c", "status": "n", "requestDateTime": "x"}', "empty_id"),
])
def test_reject_reasons(spark, value, reason):
    assert reasons(spark, [value]) == [reason]


def test_fields_are_decoded_but_not_trimmed(spark):
    value = '{"customerId": " 42", "role": "\\u0064river", "status": "New", "requestDateTime": "2024"}'
    row = intake.request_validate(records(spark, [value])).first()
    assert (row["customerId"], row["role"], row["status"]) == (" 42", "driver", "New")


def test_parse_returns_string_fields_of_objects_only(spark):
    values = ['{"customerId": 7, "role": "client"}', "[1]", GOOD]
    out = intake.request_parse(records(spark, values)).orderBy("offset").collect()
    assert [r["customerId"] for r in out] == [None, None, "0000000042"]
    assert [r["role"] for r in out] == ["client", None, "client"]


def test_accepted_plus_rejected_is_everything(spark):
    values = [GOOD, None, "", "[1]", "{}", GOOD.replace('"0000000042"', "null")] * 3
    recs = records(spark, values)
    copies = recs.unionByName(recs.limit(4))
    accepted = intake.request_validate(copies).count()
    rejected = intake.request_rejects(copies).count()
    assert accepted + rejected == len(values)
    assert set(intake.request_validate(copies).columns) >= {"partition", "offset", *REQUEST_FIELDS}
