"""Strict decoding of JSON payment messages, for batch and streaming DataFrames.

``from_json`` is lenient in four ways that matter here:

* It coerces any value into a string field. String and boolean fields are therefore parsed as
  variants and kept only if they have the expected JSON type.
* It ignores trailing content after the first object. The payload is therefore wrapped in an envelope
  ending in a sentinel, which is the second element only if the payload is exactly one JSON value.
* It continues after an error within a field. A payload with an error is therefore reparsed with its
  numeric fields as variants too. A variant accepts any valid value, so only syntax errors remain.
* It accepts three spellings besides NaN, Infinity and -Infinity. These are detected separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from riskloom.functions.reuse import reusable
from riskloom.functions.values import expand_struct
from riskloom.operators.validation import bad_fields
from riskloom.schemas import BOOLEAN, DOUBLE, LONG, PAYMENT, TEXT, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Matches +INF, -INF or +Infinity outside string literals.
_NONSTANDARD_INFINITY_REGEX = (
    r'(?s)^(?:"(?:[^"\\]++|\\.)*+"|[^"+-]++|[+-](?!INF|(?<=\+)Infinity))*+[+-]'
)

_NUMERIC_FIELD_TYPES = {
    field.name: field.dataType for field in PAYMENT if field.dataType in (DOUBLE, LONG)
}
_VARIANT_FIELD_TYPES = dict.fromkeys([*PAYMENT.names, "_seal"], VariantType())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the 20 payment fields and add a rejection ``reason``.

    ``reason`` is null for a valid message. Otherwise it is empty, malformed (not exactly one JSON
    object) or bad_field, with the invalid required fields listed in ``bad_fields``. Fields that are
    missing or have the wrong JSON type are null; unknown keys are ignored.
    """
    reason = (
        F.when(F.coalesce("payload", F.lit("")) == "", "empty")
        .when(~F.col("_is_object"), "malformed")
        .when(F.size("bad_fields") > 0, "bad_field")
    )
    envelope, body = _parse_envelope_and_body()
    return (
        messages.select("*", expand_struct(envelope))
        .select(*messages.columns, expand_struct(F.struct(body.alias("_body"))))
        .select(
            *messages.columns, F.col("_body").isNotNull().alias("_is_object"), "_body.*"
        )
        .select(*messages.columns, *map(_typed_field, PAYMENT.names), "_is_object")
        .withColumn(
            "bad_fields", F.when(F.col("_is_object"), bad_fields()).otherwise(F.array())
        )
        .withColumn("reason", reason)
        .drop("_is_object")
    )


def is_accepted() -> Column:
    """Return a predicate that is true for decoded messages that can be scored."""
    return F.col("reason").isNull()


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that can be scored."""
    return decoded.where(is_accepted()).drop("reason", "bad_fields")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their original key and payload, and the rejection reason."""
    return decoded.where(~is_accepted()).select(
        "seq", "msg_key", "payload", "reason", "bad_fields"
    )


def payload_entries() -> Column:
    """Parse an accepted payload into a map of top-level keys to nullable string values."""
    return F.from_json("payload", "map<string,string>", _STRICT_JSON_OPTIONS)


@reusable
def _parse_envelope_and_body() -> tuple[Column, Column]:
    """Return the parsed envelope and its body, which is null unless the payload is one JSON object."""
    sentinel = F.xxhash64("payload").cast(TEXT)
    envelope_json = F.concat(
        F.lit('{"_parts":['), "payload", F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )

    def parse_envelope(field_types: dict) -> Column:
        schema = build_schema(
            _parts=ArrayType(build_schema(**field_types)), _error=TEXT
        )
        return F.from_json(
            envelope_json,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_error"},
        )

    is_single_value = (F.size("_parts") == 2) & (
        F.get("_parts", 1)["_seal"].cast(TEXT) == sentinel
    )
    has_valid_syntax = (
        F.col("_error").isNull()
        | parse_envelope(_VARIANT_FIELD_TYPES)["_error"].isNull()
    )
    payload = F.col("payload")
    has_nonstandard_inf = (
        payload.contains("INF") | payload.contains("+Inf")
    ) & payload.rlike(_NONSTANDARD_INFINITY_REGEX)
    return parse_envelope(_VARIANT_FIELD_TYPES | _NUMERIC_FIELD_TYPES), F.when(
        is_single_value & has_valid_syntax & ~has_nonstandard_inf, F.get("_parts", 0)
    )


@reusable
def _typed_field(name: str) -> Column:
    value = F.col(name)
    expected_type = PAYMENT[name].dataType
    if expected_type == TEXT:
        # Strings are the only JSON values that can be cast to binary.
        value = F.try_variant_get(value, "$", "binary").cast(TEXT)
    elif expected_type == BOOLEAN:
        value = F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast(BOOLEAN))
    return value.alias(name)
