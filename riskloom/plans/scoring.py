"""Plans that score stored payments, compute history features and publish output feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DEFAULT_RULES
from riskloom.operators import monitoring, records, rules, scoring
from riskloom.operators.history import with_history
from riskloom.operators.scoring import ARRIVAL_INPUTS, SCORE_COLUMNS
from riskloom.plans.inputs import (
    materialize_account_state,
    load_scored_transactions,
    transactions,
)
from riskloom.schemas import ALERT, ENRICHED, VERSIONED_ALERT
from riskloom.sources.topics import JsonLines
from riskloom.workspace import scratch_folder


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score and fraud flag of each scorable payment, in event-time order per account."""
    scored = load_scored_transactions(spark, data_dir)
    return scored.select("seq", "transaction_id", "account_id", *SCORE_COLUMNS)


def score_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments in arrival order as the streaming job does, including late and future-dated rows."""
    payments = transactions(spark, data_dir).select("transaction_id", *ARRIVAL_INPUTS)
    scored = scoring.score_by_arrival(payments)
    return scored.select(
        "seq", "transaction_id", "account_id", "recent_count", *SCORE_COLUMNS
    )


def lifetime_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of prior amounts, and the spend deviation flag, for each payment."""
    spend_deviation = rules.spend_deviation(DEFAULT_RULES).fires.alias(
        "spend_deviation"
    )
    history = with_history(transactions(spark, data_dir))
    return history.select(
        "seq", "account_id", "prior_count", "prior_avg", spend_deviation
    )


def travel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, distance and implied speed since the account's previous payment."""
    history = with_history(transactions(spark, data_dir))
    return history.select(
        "seq", "account_id", "prev_country", "gap_ms", "distance_km", "speed_kmh"
    )


def recent_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account's payments and micro-payments in the five minutes before each payment."""
    history = with_history(transactions(spark, data_dir))
    return history.select("seq", "account_id", "recent_count", "micro_count")


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment and triggered rule, with the rule's points."""
    return scoring.rule_hits(with_history(transactions(spark, data_dir)))


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable reasons for each payment's score."""
    return load_scored_transactions(spark, data_dir).select("seq", "fraud_reasons")


def account_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the streaming scorer's per-account state after the stored payments and read it back."""
    return materialize_account_state(spark, data_dir).drop(
        "last_arrival_ms", "exact_total"
    )


def enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scored payment as a 24-field JSON record and read it back."""
    feed = _publish_and_read(
        records.enriched(load_scored_transactions(spark, data_dir))
    )
    return records.from_feed(feed, ENRICHED)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each flagged payment as a 15-field JSON alert and read it back."""
    feed = _publish_and_read(records.alerts(load_scored_transactions(spark, data_dir)))
    return records.from_feed(feed, ALERT)


def versioned_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write audit-trail alerts with all payment fields and the rule set version, and read them back."""
    feed = _publish_and_read(
        records.versioned_alerts(load_scored_transactions(spark, data_dir))
    )
    return records.from_feed(feed, VERSIONED_ALERT)


def sample_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published alert feed's oldest message and message count as a spot check."""
    return monitoring.get_oldest_alert(
        _publish_and_read(records.alerts(load_scored_transactions(spark, data_dir)))
    )


def _publish_and_read(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    feed = JsonLines(spark, scratch_folder(spark, "feed"))
    feed.publish(records.to_feed(df))
    return feed.read()
