"""Separate valid and invalid input before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.decode import decode_messages, rejected
from riskloom.operators.records import from_feed, to_feed
from riskloom.operators.validation import meets_contract, with_violations
from riskloom.sources.topics import Topic
from riskloom.workspace import run_concurrently, write_and_read


def quarantine_messages(messages: DataFrame, quarantine: Topic) -> DataFrame:
    """Quarantine unscorable messages with their rejection reason, and return all quarantined records."""
    rejected_messages = rejected(decode_messages(messages))
    quarantine.publish(to_feed(rejected_messages))
    return from_feed(quarantine.read(), rejected_messages.schema)


def split_by_contract(
    payments: DataFrame, valid_path: str, rejected_path: str
) -> DataFrame:
    """Validate payments against the strict data contract and write valid and rejected rows to new directories.

    Returns one row per violation.
    """
    _, rejected_payments = run_concurrently(
        payments.sparkSession,
        lambda: payments.where(meets_contract()).write.parquet(valid_path),
        lambda: write_and_read(
            with_violations(payments.where(~meets_contract())), rejected_path
        ),
    )
    return rejected_payments.select("seq", F.inline("violations"))
