"""Data quality checks on typed payments, covering scoring requirements and the full data contract."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite, saturating_subtract
from riskloom.functions.reuse import reusable
from riskloom.functions.times import iso_time, iso_time_micros
from riskloom.functions.values import is_identifier, list_where
from riskloom.schemas import ALLOWED_VALUES, DOUBLE, PAYMENT, REQUIRED_FIELDS


def scorable(payments: DataFrame) -> DataFrame:
    """Filter to payments whose required fields are all non-null and, if numeric, finite."""
    return payments.where(reduce(and_, map(_is_usable, REQUIRED_FIELDS)))


def get_unscorable_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that cannot be scored, with their invalid fields in ``bad_fields``."""
    return payments.withColumn("bad_fields", bad_fields()).where(
        F.size("bad_fields") > 0
    )


@reusable
def bad_fields() -> Column:
    """Return the names of a payment's required fields that are null or non-finite."""
    return list_where((~_is_usable(name), F.lit(name)) for name in REQUIRED_FIELDS)


def meets_contract() -> Column:
    """Check that all 20 payment fields are non-null, finite and among their allowed values."""
    return reduce(and_, (_field_violation(name).isNull() for name in PAYMENT.names))


def with_violations(payments: DataFrame) -> DataFrame:
    """Add ``violations``: a ``(field_name, problem)`` struct for each field that violates the contract."""
    checks = (
        F.struct(
            F.lit(name).alias("field_name"), _field_violation(name).alias("problem")
        )
        for name in PAYMENT.names
    )
    violations = F.filter(F.array(*checks), lambda check: check["problem"].isNotNull())
    return payments.withColumn("violations", violations)


def audit_event_time(payments: DataFrame) -> DataFrame:
    """Compare the sender's ``event_time`` string with the canonical ISO format of ``timestamp_ms``.

    ``status`` is no_timestamp, same (identical strings), unreadable, equivalent (the same instant in
    a different format) or different.
    """
    canonical_time = F.col("canonical_time")
    parsed_micros = F.col("stated_micros")
    status = (
        F.when(canonical_time.isNull(), "no_timestamp")
        .when(F.col("event_time") == canonical_time, "same")
        .when(parsed_micros.isNull(), "unreadable")
        .when(
            parsed_micros == F.try_multiply("timestamp_ms", F.lit(1000)), "equivalent"
        )
        .otherwise("different")
    )
    return (
        payments.withColumn("canonical_time", iso_time(F.col("timestamp_ms")))
        .withColumn(
            "stated_micros",
            F.when(
                F.col("event_time") != canonical_time,
                iso_time_micros(F.col("event_time")),
            ),
        )
        .select("seq", "canonical_time", status.alias("status"))
    )


def deduplicate_deliveries(transactions: DataFrame) -> DataFrame:
    """Deduplicate by transaction ID, keeping the first delivery and adding redelivery statistics.

    Each row without a transaction ID is treated as a distinct payment.
    """
    has_partial_nulls = F.count("amount").between(1, F.count("*") - 1)
    amounts_differ = ~F.min("amount").eqNullSafe(F.max("amount"))
    fallback_key = F.when(~is_identifier("transaction_id"), F.col("seq"))
    return (
        transactions.groupBy("transaction_id", fallback_key.alias("own_group"))
        .agg(
            F.min(F.struct("seq", "account_id", "timestamp_ms")).alias("first"),
            F.count("*").alias("deliveries"),
            (has_partial_nulls | amounts_differ).alias("amount_conflict"),
            saturating_subtract(F.max("arrival_ms"), F.min("arrival_ms")).alias(
                "spread_ms"
            ),
        )
        .select(
            "first.seq",
            "transaction_id",
            "first.account_id",
            "first.timestamp_ms",
            "deliveries",
            "amount_conflict",
            "spread_ms",
        )
    )


@reusable
def _is_usable(name: str) -> Column:
    is_present = F.col(name).isNotNull()
    return (
        is_present & is_finite(F.col(name))
        if PAYMENT[name].dataType == DOUBLE
        else is_present
    )


@reusable
def _field_violation(name: str) -> Column:
    value = F.col(name)
    violation = F.when(value.isNull(), "null")
    if PAYMENT[name].dataType == DOUBLE:
        return violation.when(~is_finite(value), "not_finite")
    if name in ALLOWED_VALUES:
        return violation.when(~value.isin(*ALLOWED_VALUES[name]), "unknown_value")
    return violation
