"""Plans that backtest the rules by injecting labelled synthetic attacks into the stored payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import attacks
from riskloom.plans.inputs import transactions
from riskloom.sources.tables import read_table
from riskloom.workspace import scratch_folder, write_and_read

_BURST_COLUMNS = (
    "anchor_seq",
    "step",
    "account_id",
    "card_id",
    "timestamp_ms",
    "country",
    "city",
    "merchant_id",
    "amount",
    "is_fraud",
    "fraud_pattern",
)


def inject_geo_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate impossible travel to a high-risk city after every 200th payment."""
    return _build_single_attack_bursts(spark, data_dir, "geo_velocity")


def inject_card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 15 micro-payments and a large purchase after every 200th payment."""
    return _build_single_attack_bursts(spark, data_dir, "card_testing")


def inject_rapid_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a burst of 25 payments after every 200th payment."""
    return _build_single_attack_bursts(spark, data_dir, "rapid_succession")


def inject_single_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scorable payments, with 2% converted to labelled single-payment frauds."""
    cities = read_table(spark, data_dir, "cities")
    return attacks.inject_single_frauds(transactions(spark, data_dir), cities).select(
        "seq",
        "account_id",
        "timestamp_ms",
        "injected",
        "amount",
        "country",
        "is_fraud",
        "fraud_pattern",
    )


def attack_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a mix of attacks into the real payments and evaluate detection for each burst."""
    injected_df = _build_bursts(spark, data_dir, attacks.ATTACK_MIX)
    combined_df = attacks.union_injected_payments(
        transactions(spark, data_dir), injected_df
    )
    return attacks.evaluate_bursts(_materialize_payments(combined_df))


def _build_single_attack_bursts(
    spark: SparkSession, data_dir: str, attack_type: str
) -> DataFrame:
    return _materialize_payments(
        _build_bursts(spark, data_dir, {attack_type: 1.0})
    ).select(*_BURST_COLUMNS)


def _build_bursts(
    spark: SparkSession, data_dir: str, attack_mix: Mapping[str, float]
) -> DataFrame:
    merchants, cities = (
        read_table(spark, data_dir, name) for name in ("merchants", "cities")
    )
    return attacks.generate_attack_bursts(
        transactions(spark, data_dir), merchants, cities, attack_mix
    )


def _materialize_payments(payments: DataFrame) -> DataFrame:
    return write_and_read(
        payments, f"{scratch_folder(payments.sparkSession, 'attacks')}/payments"
    )
