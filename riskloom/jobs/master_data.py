"""Maintain the account registry and the labelled payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.feedback import summarize_feedback
from riskloom.operators.profiles import account_profiles, build_registry_updates
from riskloom.operators.skew import look_up
from riskloom.schemas import (
    ACCOUNT,
    BOOLEAN,
    FEEDBACK,
    LONG,
    TRANSACTION,
    select_fields,
    build_schema,
)
from riskloom.sources.keyed import KeyedTable
from riskloom.workspace import materialize

_LABEL_FEEDBACK_SCHEMA = select_fields(
    FEEDBACK, ["feedback_id", "confirmed_fraud", "channel"]
)
LABEL_SCHEMA = build_schema(
    build_schema(reports=LONG), _LABEL_FEEDBACK_SCHEMA, disputed=BOOLEAN
)


def open_registry_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open or create a table with one ``ACCOUNT`` row per account."""
    return KeyedTable.create_if_missing(spark, path, ACCOUNT, ["account_id"])


def refresh_registry(registry: KeyedTable, transactions: DataFrame) -> DataFrame:
    """Upsert account profiles derived from ``transactions`` into the registry. Accounts are never deleted.

    Returns the updated registry with a ``merge_action`` column: inserted, updated or kept.
    """
    profiles = materialize(account_profiles(transactions))
    registered_accounts = registry.read().select(
        "account_id", F.lit(True).alias("was_registered")
    )
    observed_accounts = profiles.select("account_id", F.lit(True).alias("was_observed"))
    registry.merge(lambda existing: build_registry_updates(existing, profiles))
    merge_action = (
        F.when(F.col("was_observed").isNull(), "kept")
        .when(F.col("was_registered"), "updated")
        .otherwise("inserted")
    )
    return (
        registry.read()
        .join(observed_accounts, "account_id", "left")
        .join(registered_accounts, "account_id", "left")
        .select(*ACCOUNT.names, merge_action.alias("merge_action"))
    )


def open_labelled_payments_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open or create a table with one row per payment delivery, including its ``LABEL_SCHEMA`` columns."""
    return KeyedTable.create_if_missing(
        spark, path, build_schema(TRANSACTION, LABEL_SCHEMA), ["seq"]
    )


def insert_new_payments(table: KeyedTable, transactions: DataFrame) -> None:
    """Insert payment deliveries that are not already in the table as unlabelled rows."""
    null_feedback = {
        field.name: F.lit(None).cast(field.dataType) for field in _LABEL_FEEDBACK_SCHEMA
    }
    unlabelled = transactions.withColumns(
        {"reports": F.lit(0), "disputed": F.lit(False), **null_feedback}
    )
    table.insert_new(unlabelled)


def merge_labels(table: KeyedTable, feedback: DataFrame) -> None:
    """Update labels from ``feedback``, which must hold all reports to date. Only changes are written."""
    labels = summarize_feedback(feedback).select(
        "transaction_id", F.struct(*LABEL_SCHEMA.names).alias("label")
    )

    def build_label_updates(existing: DataFrame) -> DataFrame:
        return (
            look_up(existing, labels, "transaction_id", "inner")
            .where(~F.col("label").eqNullSafe(F.struct(*LABEL_SCHEMA.names)))
            .select(*TRANSACTION.names, "label.*")
        )

    table.merge(build_label_updates)
