"""Output record formats and serialization for payments, scores and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from riskloom.config import DEFAULT_RULES
from riskloom.functions.reuse import reusable
from riskloom.functions.times import current_time_ms
from riskloom.functions.values import expand_struct, is_identifier, to_json_object
from riskloom.schemas import (
    ALERT,
    BOOLEAN,
    DOUBLE,
    ENRICHED,
    HEADERS,
    LONG,
    PAYMENT,
    TEXT,
    VERSIONED_ALERT,
)

# Header values that consumers of the raw topic expect.
MESSAGE_SOURCE = "transaction-generator"
MESSAGE_SCHEMA_VERSION = "1.0"

_DEFAULTS = {TEXT: "", DOUBLE: 0.0, LONG: 0, BOOLEAN: False, ArrayType(TEXT): []}


def flatten_location(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the producer's nested ``location`` and select the 20 payment fields plus ``extra_cols``."""
    return payments.select("*", "location.*").select(*PAYMENT.names, *extra_cols)


def to_messages(
    payments: DataFrame, *extra_cols: str, source: str = MESSAGE_SOURCE
) -> DataFrame:
    """Serialize flat payments as JSON messages for the raw topic, keyed by account, with three headers."""
    headers = {
        "fraud_pattern": F.col("fraud_pattern"),
        "source": F.lit(source),
        "schema_version": F.lit(MESSAGE_SCHEMA_VERSION),
    }
    header_list = F.array(
        *(F.struct(F.lit(key), value.alias("v")) for key, value in headers.items())
    )
    return payments.select(
        F.col("account_id").alias("msg_key"),
        expand_struct(F.struct(to_json_object(PAYMENT.names).alias("payload"))),
        header_list.cast(HEADERS).alias("headers"),
        *extra_cols,
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the fields of ``schema``, filling null and missing values with "", 0, false or []."""
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _cast_or_default(f.name, f.dataType, source_types.get(f.name))
            for f in schema
        )
    )


def enriched(scored: DataFrame) -> DataFrame:
    """Return all scored payments with the 24 fields of the enriched feed."""
    return conform_to_schema(scored, ENRICHED)


def alerts(scored: DataFrame) -> DataFrame:
    """Return flagged payments with the 15 fields of the alert feed."""
    return conform_to_schema(scored.where("fraud_detected"), ALERT)


def deduplicate_alerts(alerts: DataFrame, order_by: str = "seq") -> DataFrame:
    """Keep the first alert for each transaction ID. Alerts without an ID are all retained."""
    fallback_key = F.when(~is_identifier("transaction_id"), F.col(order_by))
    first_alert = F.min_by(F.struct(*alerts.columns), order_by).alias("first")
    return (
        alerts.groupBy("transaction_id", fallback_key)
        .agg(first_alert)
        .select("first.*")
    )


def versioned_alerts(
    scored: DataFrame, version: str = DEFAULT_RULES.version
) -> DataFrame:
    """Return flagged payments unmodified, with the scoring result, detection time and rules version."""
    metadata = {
        "detection_timestamp": current_time_ms(),
        "detection_version": F.lit(version),
    }
    return (
        scored.where("fraud_detected")
        .withColumns(metadata)
        .select(*VERSIONED_ALERT.names)
    )


def to_feed(records: DataFrame) -> DataFrame:
    """Serialize each row as an unkeyed message with a JSON object payload."""
    return records.select(to_json_object(records.columns).alias("payload"))


def from_feed(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages written by :func:`to_feed`, failing on malformed payloads."""
    parsed = F.from_json("payload", schema, {"mode": "FAILFAST"})
    return messages.select(expand_struct(parsed))


@reusable
def _cast_or_default(
    name: str, target_type: DataType, source_type: DataType | None
) -> Column:
    default = F.lit(_DEFAULTS[target_type]).cast(target_type)
    return (
        default
        if source_type is None
        else F.coalesce(F.col(name).cast(target_type), default)
    ).alias(name)
