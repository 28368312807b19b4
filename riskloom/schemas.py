"""Schemas and allowed values for all input and output records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT, BOOLEAN = StringType(), BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def build_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``schemas`` and append the given ``fields``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


PAYMENT = build_schema(
    transaction_id=TEXT,
    account_id=TEXT,
    card_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    transaction_type=TEXT,
    merchant_id=TEXT,
    merchant_name=TEXT,
    merchant_category=TEXT,
    country=TEXT,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timestamp_ms=LONG,
    event_time=TEXT,
    is_fraud=BOOLEAN,
    fraud_pattern=TEXT,
    device_id=TEXT,
    ip_address=TEXT,
    session_id=TEXT,
)

# Fields required to score a payment.
REQUIRED_FIELDS = (
    "account_id",
    "amount",
    "country",
    "latitude",
    "longitude",
    "timestamp_ms",
)

# Values allowed by the strict payment contract.
ALLOWED_VALUES = {
    "transaction_type": ("purchase", "withdrawal", "transfer", "refund"),
    "merchant_category": (
        "grocery",
        "gas_station",
        "restaurant",
        "online_retail",
        "atm",
        "luxury_goods",
        "travel",
        "electronics",
        "pharmacy",
        "entertainment",
    ),
    "fraud_pattern": (
        "none",
        "high_amount",
        "geo_velocity",
        "rapid_succession",
        "unusual_country",
        "card_testing",
        "account_takeover",
    ),
}

LOCATION = select_fields(PAYMENT, ["country", "city", "latitude", "longitude"])

# Producer-side payment schema, with the four location fields nested in a struct.
NESTED_PAYMENT = build_schema(
    PAYMENT[: PAYMENT.names.index("country")],
    build_schema(location=LOCATION),
    PAYMENT[PAYMENT.names.index("timestamp_ms") :],
)

# A queued payment with its send order and the number of failed send attempts so far.
QUEUED_PAYMENT = build_schema(
    build_schema(seq=LONG, failed_attempts=LONG), NESTED_PAYMENT
)

SCORE = build_schema(
    risk_score=DOUBLE,
    fraud_detected=BOOLEAN,
    fraud_reasons=ArrayType(TEXT),
    txn_count_lifetime=LONG,
    avg_amount_lifetime=DOUBLE,
    detection_ts=LONG,
)

_PURCHASE_FIELDS = build_schema(
    select_fields(
        PAYMENT, ["transaction_id", "account_id", "card_id", "amount", "currency"]
    ),
    select_fields(PAYMENT, ["merchant_name", "merchant_category", "country", "city"]),
)
_VERDICT_FIELDS = select_fields(
    SCORE, ["risk_score", "fraud_detected", "fraud_reasons"]
)

# The 24 fields shared by the enriched feed and the score table.
ENRICHED = build_schema(
    _PURCHASE_FIELDS,
    select_fields(PAYMENT, ["latitude", "longitude", "timestamp_ms", "event_time"]),
    select_fields(PAYMENT, ["is_fraud", "fraud_pattern"]),
    SCORE,
    select_fields(PAYMENT, ["device_id", "ip_address", "session_id"]),
)
SCORE_TABLE = build_schema(build_schema(seq=LONG), ENRICHED)

# Data file and commit log schemas for a score table written by another job.
STORED_SCORE = build_schema(build_schema(row_id=LONG, file_id=LONG), SCORE_TABLE)
SCORE_COMMIT = build_schema(commit_id=LONG, committed_ms=LONG, file_id=LONG)

# The 15 fields of the alert feed.
ALERT = build_schema(
    _PURCHASE_FIELDS,
    select_fields(PAYMENT, ["timestamp_ms", "event_time"]),
    _VERDICT_FIELDS,
    detection_ts=LONG,
)

VERSIONED_ALERT = build_schema(
    build_schema(seq=LONG),
    PAYMENT,
    _VERDICT_FIELDS,
    detection_timestamp=LONG,
    detection_version=TEXT,
)

# An order-independent sum of doubles, split into integer multiples of two large units, the
# remainder to 17 decimal places, and the residual of very small values beyond that precision.
EXACT_TOTAL = build_schema(
    huge=DOUBLE, coarse=DOUBLE, fine=DecimalType(37, 17), minute=DOUBLE
)

# Per-account state of the streaming scorer. The two arrays are parallel, oldest entry first.
ACCOUNT_STATE = build_schema(
    account_id=TEXT,
    txn_count_lifetime=LONG,
    total_amount_lifetime=DOUBLE,
    last_country=TEXT,
    last_lat=DOUBLE,
    last_lon=DOUBLE,
    last_timestamp=LONG,
    recent_ts=ArrayType(LONG),
    recent_amounts=ArrayType(DOUBLE),
    last_arrival_ms=LONG,
    exact_total=EXACT_TOTAL,
)

HEADERS = ArrayType(build_schema(key=TEXT, value=TEXT))

MESSAGE = build_schema(
    seq=LONG,
    partition_id=LONG,
    msg_offset=LONG,
    arrival_ms=LONG,
    msg_key=TEXT,
    payload=TEXT,
    headers=HEADERS,
)

TRANSACTION = build_schema(build_schema(seq=LONG, arrival_ms=LONG), PAYMENT)

DEAD_LETTER = build_schema(letter_id=LONG, arrival_ms=LONG, msg_key=TEXT, payload=TEXT)

CONSUMER_OFFSET = build_schema(
    group_id=TEXT, partition_id=LONG, committed_offset=LONG, committed_ms=LONG
)

FEEDBACK = build_schema(
    feedback_id=LONG,
    transaction_id=TEXT,
    confirmed_fraud=BOOLEAN,
    channel=TEXT,
    reported_at=TimestampType(),
    note=TEXT,
)

ACCOUNT = build_schema(
    account_id=TEXT,
    card_id=TEXT,
    home_country=TEXT,
    home_city=TEXT,
    home_lat=DOUBLE,
    home_lon=DOUBLE,
    avg_txn_amount=DOUBLE,
    device_id=TEXT,
    is_high_risk=BOOLEAN,
)

MERCHANT = build_schema(merchant_id=TEXT, merchant_name=TEXT, merchant_category=TEXT)

CITY = build_schema(build_schema(city_id=LONG), LOCATION)
