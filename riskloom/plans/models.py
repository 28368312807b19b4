"""Plans that train models on the stored payments and return their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import (
    anomalies,
    fraud_model,
    pattern_model,
    rule_weights,
    segments,
)
from riskloom.operators.history import with_history
from riskloom.plans.inputs import model_feedback, transactions
from riskloom.workspace import scratch_folder


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's effect on the odds of confirmed fraud, to validate its hand-tuned weight."""
    history = with_history(transactions(spark, data_dir))
    return rule_weights.learn_rule_weights(history, model_feedback(spark, data_dir))


def retrain_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model on earlier feedback labels and predict fraud probabilities for the latest week."""
    payments = transactions(spark, data_dir)
    feedback_df = model_feedback(spark, data_dir)
    return fraud_model.retrain(
        payments, feedback_df, scratch_folder(spark, "models")
    ).scores


def classify_fraud_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud pattern of each fraudulent payment in the latest week."""
    return pattern_model.classify_patterns(transactions(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by activity, spend and travel."""
    return segments.segment_accounts(transactions(spark, data_dir))


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each payment using an unsupervised model."""
    return anomalies.compute_anomaly_scores(transactions(spark, data_dir))
