"""Publish payments to the raw topic and replay dead letters."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import is_identifier, to_json_object, payload_bytes
from riskloom.operators.decode import accepted, decode_messages, is_accepted
from riskloom.operators.records import flatten_location, to_feed, to_messages
from riskloom.operators.skew import look_up
from riskloom.schemas import HEADERS, PAYMENT, TEXT
from riskloom.sources.topics import MAX_PAYLOAD_BYTES, QUEUE_SEQ, Topic
from riskloom.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

# Maximum number of retries per message after the initial attempt fails.
MAX_RETRIES = 3

TOO_LARGE = "too_large"
RETRIES_EXHAUSTED = "retries_exhausted"

# JSON escaping expands a byte to at most six, and a payment's keys and numbers take under 1000 bytes.
_MOST_BYTES_PER_BYTE, _MOST_OTHER_BYTES = 6, 1000


class DeliveryReport(NamedTuple):
    """Delivered and failed message counts, plus the total, fraud-labelled count and payload size across both."""

    delivered: int
    failed: int
    total: int
    fraud: int
    payload_bytes: int


def publish_payments(
    outbox: DataFrame,
    raw: Topic,
    dead_letters: Topic,
    max_bytes: int = MAX_PAYLOAD_BYTES,
) -> DeliveryReport:
    """Publish nested payments as is, without reordering. Oversized payments go to the dead-letter topic."""
    payments = flatten_location(outbox).withColumn(
        "reason", F.when(_exceeds_payload_size(max_bytes), TOO_LARGE)
    )
    return _publish(payments, raw, dead_letters)


def publish_queue(
    queue: DataFrame,
    raw: Topic,
    dead_letters: Topic,
    retries: int = MAX_RETRIES,
    max_bytes: int = MAX_PAYLOAD_BYTES,
) -> DeliveryReport:
    """Publish ``QUEUED_PAYMENT`` rows in ``seq`` order, regardless of storage order.

    Scores depend on arrival order, so it is preserved within each partition of both topics. A payment that
    is oversized, or whose ``failed_attempts`` exceed ``retries``, is dead-lettered without blocking others.
    """
    reason = F.when(_exceeds_payload_size(max_bytes), TOO_LARGE)
    reason = reason.when(
        F.coalesce("failed_attempts", F.lit(0)) > retries, RETRIES_EXHAUSTED
    )
    payments = flatten_location(queue, "seq", "failed_attempts").withColumn(
        "reason", reason
    )
    return _publish(
        payments.withColumnRenamed("seq", QUEUE_SEQ), raw, dead_letters, QUEUE_SEQ
    )


def _publish(
    payments: DataFrame, raw: Topic, dead_letters: Topic, *order_cols: str
) -> DeliveryReport:
    """Publish payments, routing those with a ``reason`` to the dead-letter topic.

    An unwritable topic is not a message-level error, so the job fails before anything is dead-lettered.
    """

    def build_messages(condition: Column) -> DataFrame:
        return to_messages(payments.where(condition), "reason", "is_fraud", *order_cols)

    metrics = {"total": F.count("*"), "fraud": F.count_if("is_fraud")}
    metrics["payload_bytes"] = F.sum(payload_bytes())
    delivered = raw.publish(build_messages(F.col("reason").isNull()), metrics)
    failed = dead_letters.publish(
        _clear_headers(build_messages(F.col("reason").isNotNull())), metrics
    )
    totals = {name: delivered[name] + failed[name] for name in metrics}
    report = DeliveryReport(delivered["total"], failed["total"], **totals)
    log.info("published payments: %s", report)
    return report


def _exceeds_payload_size(max_bytes: int) -> Column:
    """Check whether a payload would exceed ``max_bytes``. Only payments with long strings are serialized."""
    combined_text = F.concat_ws(
        "", *(field.name for field in PAYMENT if field.dataType == TEXT)
    )
    size_upper_bound = (
        F.octet_length(combined_text).cast("long") * _MOST_BYTES_PER_BYTE
        + _MOST_OTHER_BYTES
    )
    return F.when(
        size_upper_bound > max_bytes,
        F.octet_length(to_json_object(PAYMENT.names)) > max_bytes,
    )


def triage_dead_letters(dead_letters: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Assign each dead letter an ``outcome``. Only those marked ``replayed`` should be republished.

    The other outcomes are ``unreadable``, ``no_id``, ``delivered`` (already on the topic), ``too_large``
    and ``duplicate`` (same transaction as an earlier dead letter within the size limit).
    """
    has_id = is_identifier("transaction_id")
    within_size_limit = payload_bytes() <= MAX_PAYLOAD_BYTES
    decoded = materialize(
        decode_messages(dead_letters).select(
            "letter_id",
            "msg_key",
            "payload",
            is_accepted().alias("is_readable"),
            F.when(is_accepted(), F.col("transaction_id")).alias("transaction_id"),
        )
    )
    delivered_ids = accepted(decode_messages(raw_messages)).select(
        "transaction_id", F.lit(True).alias("is_delivered")
    )
    delivery_status = (
        decoded.where(has_id)
        .groupBy("transaction_id")
        .agg(F.min(F.when(within_size_limit, F.col("letter_id"))).alias("first_letter"))
        .join(delivered_ids.distinct(), "transaction_id", "left")
    )
    outcome = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(~has_id, "no_id")
        .when(F.col("is_delivered"), "delivered")
        .when(~within_size_limit, "too_large")
        .when(F.col("letter_id") > F.col("first_letter"), "duplicate")
        .otherwise("replayed")
    )
    return look_up(
        decoded, delivery_status, "transaction_id", spread_by="letter_id"
    ).select(
        "letter_id", "msg_key", "transaction_id", outcome.alias("outcome"), "payload"
    )


def replay_dead_letters(
    dead_letters: DataFrame, raw_messages: DataFrame, raw: Topic, investigation: Topic
) -> DataFrame:
    """Republish each undelivered payment once, in ``letter_id`` order.

    Messages that cannot be replayed go to ``investigation``. Returns the triage results.
    """
    # Materialize first, since publishing may modify the topic that `raw_messages` reads.
    triage = materialize(triage_dead_letters(dead_letters, raw_messages))
    outcome = F.col("outcome")
    to_replay = triage.where(outcome == "replayed").withColumnRenamed(
        "letter_id", QUEUE_SEQ
    )
    to_investigate = triage.where(outcome.isin("unreadable", "no_id", "too_large"))
    run_concurrently(
        dead_letters.sparkSession,
        lambda: raw.publish(_clear_headers(to_replay)),
        lambda: investigation.publish(to_feed(to_investigate)),
    )
    return triage.drop("payload")


def _clear_headers(messages: DataFrame) -> DataFrame:
    return messages.withColumn("headers", F.array().cast(HEADERS))
