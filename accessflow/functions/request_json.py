"""Strict parsing and validation of request messages, as column expressions.

A message is accepted only if, ignoring JSON whitespace around it, it is exactly
one strict JSON object with the four request keys (matched case-sensitively),
each a JSON string or null, and a non-empty string ``customerId``.

Spark's ``try_parse_json`` already rejects single quotes, repeated keys and
other non-standard syntax, but it stops after the first value and so accepts
trailing text. The text is therefore parsed as the first element of an array
whose second and last element is the text's own SHA-256 digest. Trailing text
breaks the array, adds an element or closes the array early; in no case is the
digest the second element, and no text can contain its own digest.

Everything here is a built-in expression, so it runs inside whole-stage
code generation and works the same on batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_FIELDS = ("customerId", "role", "status", "requestDateTime")

# Reject reasons, in the order in which they are tested.
REJECT_REASONS = ("null_payload", "malformed", "not_object", "missing_field",
                  "wrong_type", "null_id", "empty_id")

_WRAPPED = "_wrapped_json"
_OBJECT = "_request_object"
_OBJECT_TYPE = "struct<" + ",".join(f"{name}:variant" for name in REQUEST_FIELDS) + ">"


def _with_wrapped_json(messages: DataFrame, value: Column) -> tuple[DataFrame, Column]:
    """Add the wrapped text as a variant; the condition tells whether it is one strict value."""
    digest = F.sha2(value, 256)
    parsed = messages.withColumn(
        _WRAPPED, F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]'))))
    return parsed, F.coalesce(F.try_variant_get(F.col(_WRAPPED), "$[1]", "string") == digest, F.lit(False))


def object_fields(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per top-level key of each value that is one strict object: adds ``field, json_type``.

    Names are decoded and otherwise unchanged. Other values give no row.
    """
    parsed, single = _with_wrapped_json(messages, F.col(value_col))
    fields = F.try_variant_get(F.col(_WRAPPED), "$[0]", "map<string,variant>")
    kind = F.schema_of_variant(F.col("_field_value"))
    json_type = (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
                 .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
                 .otherwise("number"))
    return (parsed.select(*messages.columns, F.explode(F.when(single, fields)).alias("field", "_field_value"))
            .withColumn("json_type", json_type).drop("_field_value"))


def with_request_fields(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the four request fields and ``reason`` (null when accepted).

    Fields are the decoded JSON strings of a strict object and null otherwise,
    with no trimming or case change. ``reason`` is the first failing rule of
    ``REJECT_REASONS``.

    The object is read once into a struct of four variants, matched by exact
    key name: a missing key gives SQL null, a JSON null the ``VOID`` type, and
    anything but an object a null struct.
    """
    value = F.col(value_col)
    parsed, single = _with_wrapped_json(messages, value)
    parsed = parsed.withColumn(
        _OBJECT, F.when(single, F.try_variant_get(F.col(_WRAPPED), "$[0]", _OBJECT_TYPE)))
    obj = F.col(_OBJECT)
    field_types = {name: F.schema_of_variant(obj[name]) for name in REQUEST_FIELDS}
    missing = [obj[name].isNull() for name in REQUEST_FIELDS]
    bad_type = [~t.isin("STRING", "VOID") for t in field_types.values()]
    typed = {name: F.when(field_types[name] == "STRING",
                          F.try_variant_get(obj[name], "$", "string"))
             for name in REQUEST_FIELDS}
    reason = (F.when(value.isNull(), F.lit("null_payload"))
              .when(~single, F.lit("malformed"))
              .when(obj.isNull(), F.lit("not_object"))
              .when(_any(missing), F.lit("missing_field"))
              .when(_any(bad_type), F.lit("wrong_type"))
              .when(field_types["customerId"] == "VOID", F.lit("null_id"))
              .when(typed["customerId"] == "", F.lit("empty_id")))
    return (parsed
            .select("*", *[c.alias(n) for n, c in typed.items()], reason.alias("reason"))
            .drop(_WRAPPED, _OBJECT))


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for cond in conditions[1:]:
        out = out | cond
    return out
