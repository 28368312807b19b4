"""Fraud investigation plans: alert cases, review queues, compromised merchants and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cases, feedback, links
from riskloom.plans.inputs import model_feedback, load_scored_transactions, transactions


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's alerts into cases using a 30-minute inactivity gap."""
    return cases.alert_cases(load_scored_transactions(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 flagged and 20 unflagged payments per day for manual review, with sampling weights."""
    return cases.sample_for_review(load_scored_transactions(spark, data_dir))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where card data may have been compromised."""
    feedback_df = model_feedback(spark, data_dir)
    return feedback.common_points_of_purchase(
        transactions(spark, data_dir), feedback_df
    )


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices, cards and IP addresses used by multiple accounts."""
    return links.shared_identifiers(transactions(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared devices or cards."""
    return links.account_rings(transactions(spark, data_dir))


def hops_to_confirmed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's shortest-path distance to confirmed fraud via shared devices and cards."""
    feedback_df = model_feedback(spark, data_dir)
    return links.hops_to_confirmed_fraud(transactions(spark, data_dir), feedback_df)


def propagate_device_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by propagating risk from confirmed fraud through shared devices."""
    feedback_df = model_feedback(spark, data_dir)
    return links.propagate_device_risk(transactions(spark, data_dir), feedback_df)
