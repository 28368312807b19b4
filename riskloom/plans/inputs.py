"""Input loaders and helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.account_state import export_account_state
from riskloom.operators.decode import decode_messages
from riskloom.operators.scoring import score_by_event_time
from riskloom.sources.tables import ensure_parallelism, read_table
from riskloom.sources.topics import DEAD_LETTER_TOPIC, RAW_TOPIC, MessageLog
from riskloom.workspace import scratch_folder


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``transactions`` table without transformation."""
    return read_table(spark, data_dir, "transactions")


def load_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions in event-time order, using arrival time as the detection timestamp."""
    scored = score_by_event_time(transactions(spark, data_dir))
    return scored.withColumn("detection_ts", F.col("arrival_ms"))


def materialize_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scorer's account state after all transactions to a table and read it back."""
    output_dir = scratch_folder(spark, "account-state")
    return export_account_state(transactions(spark, data_dir), output_dir).read()


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic's stored messages."""
    return read_table(spark, data_dir, "raw_messages")


def raw_topic(spark: SparkSession, data_dir: str) -> MessageLog:
    """Open the raw topic. Existing messages are read in place; new ones go to a scratch directory."""
    return MessageLog(
        spark,
        scratch_folder(spark, "raw-topic"),
        history=f"{data_dir}/raw_messages.parquet",
    )


def create_topics(spark: SparkSession) -> dict[str, MessageLog]:
    """Create empty raw and dead-letter topics, keyed by topic name."""
    topics_dir = scratch_folder(spark, "topics")
    return {
        RAW_TOPIC: MessageLog(spark, f"{topics_dir}/{RAW_TOPIC}"),
        DEAD_LETTER_TOPIC: MessageLog(
            spark, f"{topics_dir}/{DEAD_LETTER_TOPIC}", partitions=1
        ),
    }


def read_messages_for_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages with enough partitions to parse them on all cores."""
    return ensure_parallelism(raw_messages(spark, data_dir), "seq")


def load_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode raw messages, adding payment fields or a rejection reason to each."""
    return decode_messages(read_messages_for_decoding(spark, data_dir))


def model_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feedback from manual reviews and chargebacks."""
    return read_table(spark, data_dir, "model_feedback")


def read_scores_and_commit_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the data file rows and commit log of a score table written by another job."""
    return read_table(spark, data_dir, "stored_scores"), read_table(
        spark, data_dir, "score_commits"
    )


def midpoint(df: DataFrame, column: str) -> int:
    """Return the midpoint of a column's min and max, rounded down, or 0 if it has no non-null values."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return 0 if min_value is None else (min_value + max_value) // 2
