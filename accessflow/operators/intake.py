"""Intake operators: payloads, parsing, validation, rejects and row keys.

All operators take a DataFrame of message-log records (see
``accessflow.sources.messages``) and work the same on batch and streaming input.
Only operators that promise "one row per distinct record" remove copies; the
request state does not need it, because copies of a record carry the same
position and collapse when the latest request per key is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions.request_json import REQUEST_FIELDS, with_request_fields
from accessflow.sources.messages import POSITION, distinct_records


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, evaluating it only once per row.

    A plain ``where`` on a parsed column is pushed below the projections that
    compute it, and the optimizer then copies the whole parse into the
    predicate once per use. Exploding a one-element array that is null
    when the condition fails selects the same rows without moving the
    condition, so the parse runs once per record.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", keep).drop("_keep")


def message_payloads(messages: DataFrame) -> DataFrame:
    """Distinct records with a non-null value: position, time and the raw text."""
    return (distinct_records(messages.where(F.col("value").isNotNull()))
            .select("partition", "offset", "timestamp", "value"))


def classify(messages: DataFrame) -> DataFrame:
    """Records plus the four parsed fields and a ``reason`` (null = accepted)."""
    return with_request_fields(messages)


def request_parse(messages: DataFrame) -> DataFrame:
    """Distinct records with the four fields of a strict JSON object, else nulls."""
    parsed = classify(messages.select(*POSITION, "value"))
    return distinct_records(parsed.drop("value")).select("partition", "offset", *REQUEST_FIELDS)


def accepted_messages(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Accepted messages: position, record time and the four fields.

    The payload text is projected away before copies are removed, so the
    shuffle for ``distinct`` carries only the small parsed columns.
    """
    parsed = classify(messages.select(*POSITION, "timestamp", "value"))
    accepted = rows_where(parsed, F.col("reason").isNull()).select(
        *POSITION, "timestamp", *REQUEST_FIELDS)
    if distinct:
        accepted = distinct_records(accepted)
    return accepted


def request_validate(messages: DataFrame) -> DataFrame:
    """One row per distinct accepted record: partition, offset, timestamp, fields."""
    return accepted_messages(messages).select("partition", "offset", "timestamp", *REQUEST_FIELDS)


def rejected_messages(messages: DataFrame, distinct: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records that fail validation, with the first failing reason and ``extra`` columns."""
    columns = [*POSITION, "timestamp", "value", *extra]
    rejects = rows_where(classify(messages.select(*columns)), F.col("reason").isNotNull()).select(
        *columns, "reason")
    if distinct:
        rejects = distinct_records(rejects)
    return rejects


def request_rejects(messages: DataFrame) -> DataFrame:
    """One row per distinct rejected record: position, time, raw value, reason."""
    return rejected_messages(messages).select("partition", "offset", "timestamp", "value", "reason")


def request_keying(accepted: DataFrame) -> DataFrame:
    """Give each accepted message its row key, an exact copy of the customer id.

    The role is deliberately not part of the key: ids are unique across roles.
    """
    return accepted.select(F.col("customerId").alias("rowkey"), "partition", "offset",
                           "timestamp", *REQUEST_FIELDS)
