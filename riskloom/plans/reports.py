"""Reports for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import reports, sketches
from riskloom.plans.inputs import load_scored_transactions, transactions
from riskloom.sources.tables import read_table


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently detected alerts with their fraud reasons."""
    return reports.recent_alerts(spark, _register_scores_view(spark, data_dir))


def fraud_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count, alert count and mean risk score per country, ranked by alert count."""
    return reports.fraud_by_country(spark, _register_scores_view(spark, data_dir))


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts and the peak risk score for each account with an alert."""
    return reports.account_risk_profile(spark, _register_scores_view(spark, data_dir))


def pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions labelled as fraud by attack pattern."""
    return reports.pattern_counts(transactions(spark, data_dir))


def daily_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, alerts and risk by day, country and merchant category, with subtotals."""
    return reports.daily_risk_rollup(load_scored_transactions(spark, data_dir))


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by alert count in each category."""
    merchants = read_table(spark, data_dir, "merchants")
    return reports.merchant_risk_ranking(
        load_scored_transactions(spark, data_dir), merchants
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's score distribution from the overall distribution."""
    return reports.score_drift(load_scored_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend percentiles per merchant category to calibrate the amount thresholds."""
    return sketches.estimate_amount_quantiles(transactions(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and lifetime distinct accounts to size the scorer's state."""
    return sketches.estimate_active_accounts(transactions(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, cards, devices and merchants with at least 1% of all payments."""
    return sketches.find_heavy_hitters(transactions(spark, data_dir))


def _register_scores_view(spark: SparkSession, data_dir: str) -> str:
    return reports.register_scores(load_scored_transactions(spark, data_dir))
