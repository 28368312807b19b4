"""Plans that evaluate the rules against fraud labels and backtest rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import evaluation, feedback
from riskloom.plans.inputs import model_feedback, load_scored_transactions, transactions


def detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerted and missed payments per labelled fraud pattern."""
    return evaluation.detection_report(load_scored_transactions(spark, data_dir))


def missed_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments labelled as fraud that raised no alert, with any rules that fired."""
    return evaluation.missed_frauds(load_scored_transactions(spark, data_dir))


def time_to_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time elapsed and amount spent before each labelled attack's first alert."""
    return evaluation.time_to_detect(load_scored_transactions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every possible alert threshold."""
    return evaluation.threshold_sweep(load_scored_transactions(spark, data_dir))


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule fires and how many alerts would be lost without it."""
    return evaluation.rule_ablation(load_scored_transactions(spark, data_dir))


def rule_change_whatif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts gained or lost with a ten-minute card-testing window and new countries rated risky."""
    return evaluation.find_changed_verdicts(
        transactions(spark, data_dir),
        evaluation.TEN_MINUTE_CARD_TESTING,
        new_country_is_risky=True,
    )


def confirmed_alert_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alert precision and missed fraud from review and chargeback feedback."""
    feedback_df = model_feedback(spark, data_dir)
    return feedback.confirmed_alert_precision(
        load_scored_transactions(spark, data_dir), feedback_df
    )
