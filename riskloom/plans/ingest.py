"""Ingestion plans that publish, decode and validate payments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.values import expand_struct
from riskloom.jobs import publishing, quality_gate
from riskloom.operators import monitoring, validation
from riskloom.operators.decode import accepted
from riskloom.plans.inputs import (
    load_decoded_messages,
    read_messages_for_decoding,
    create_topics,
    transactions,
)
from riskloom.schemas import PAYMENT, select_fields
from riskloom.sources.tables import read_table
from riskloom.sources.topics import (
    QUEUE_SEQ,
    RAW_TOPIC,
    SENT_MESSAGE,
    JsonLines,
    MessageLog,
)
from riskloom.workspace import scratch_folder


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as keyed JSON messages and read them back from the raw and dead-letter topics."""
    topics = create_topics(spark)
    publishing.publish_payments(read_table(spark, data_dir, "outbox"), *topics.values())
    messages = _union_topics({name: topic.read() for name, topic in topics.items()})
    parsed_payload = F.from_json(
        "payload", select_fields(PAYMENT, ["transaction_id", "country", "city"])
    )
    return messages.select(
        "topic", "msg_key", "payload", "headers", expand_struct(parsed_payload)
    )


def publish_outbox_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox queue in send order and return each message with its topic, partition and offset."""
    topics = create_topics(spark)
    publishing.publish_queue(
        read_table(spark, data_dir, "outbox_queue"), *topics.values()
    )
    topic_dfs = {
        name: monitoring.with_key_positions(topic.read(SENT_MESSAGE))
        for name, topic in topics.items()
    }
    return _union_topics(topic_dfs).select(
        F.col(QUEUE_SEQ).alias("seq"),
        *(
            "topic",
            "reason",
            "partition_id",
            "msg_offset",
            "key_position",
            "msg_key",
            "payload",
            "headers",
        ),
        expand_struct(
            F.from_json("payload", select_fields(PAYMENT, ["transaction_id"]))
        ),
    )


def parse_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw topic's valid messages into typed payment records."""
    return accepted(load_decoded_messages(spark, data_dir)).select(
        "seq", *PAYMENT.names
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that cannot be scored to a dead-letter sink with the rejection reason."""
    quarantine = JsonLines(spark, scratch_folder(spark, "quarantine"))
    return quality_gate.quarantine_messages(
        read_messages_for_decoding(spark, data_dir), quarantine
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish eligible undelivered messages and return the outcome for every dead letter."""
    output_dir = scratch_folder(spark, "dead-letters")
    return publishing.replay_dead_letters(
        read_table(spark, data_dir, "dead_letters"),
        read_messages_for_decoding(spark, data_dir),
        MessageLog(spark, f"{output_dir}/{RAW_TOPIC}"),
        JsonLines(spark, f"{output_dir}/investigation"),
    )


def validate_strict_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected rows separately and return every violation of the full payment contract."""
    output_dir = scratch_folder(spark, "validated")
    payments = transactions(spark, data_dir)
    return quality_gate.split_by_contract(
        payments, f"{output_dir}/valid", f"{output_dir}/rejected"
    )


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payment's ``event_time`` string matches its ``timestamp_ms``."""
    return validation.audit_event_time(transactions(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments, keeping the first delivery and flagging conflicting amounts."""
    return validation.deduplicate_deliveries(transactions(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON payload fields observed for each schema version."""
    return monitoring.payload_field_drift(load_decoded_messages(spark, data_dir))


def _union_topics(topic_dfs: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (df.withColumn("topic", F.lit(name)) for name, df in topic_dfs.items())
    return reduce(DataFrame.unionByName, tagged_dfs)
