"""Point-in-time model features, computed only from the payment and earlier arrivals, never from labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, SECOND_MS, RuleConfig
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.values import identifier_or_null
from riskloom.operators.arrival import arrival_timeline, with_sliced_arrival_history
from riskloom.operators.scoring import ARRIVAL_INPUTS, with_scores
from riskloom.operators.validation import scorable
from riskloom.workspace import materialize

FEATURES = (
    "size",
    "is_micro",
    "size_vs_mean",
    "experience",
    "recent_count",
    "micro_count",
    "pause",
    "distance",
    "speed",
    "changed_country",
    "risky_country",
    "country_novelty",
    "device_novelty",
    "device_experience",
)

_TRAINING_ROWS_PER_PARTITION = 250_000
_MIN_TRAINING_PARTITIONS = 8


def build_payment_features(
    transactions: DataFrame, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Build and materialize the identifiers, live ``risk_score`` and ``FEATURES`` of each scorable payment.

    Null and non-finite feature values are replaced with 0.
    """
    timeline = arrival_timeline(transactions)
    device = identifier_or_null("device_id").alias("device_id")
    payments = timeline.sliced(
        scorable(transactions).select(*ARRIVAL_INPUTS, "transaction_id", device)
    )
    payments = timeline.with_earlier_uses(payments, "country_uses", "country")
    payments = timeline.with_earlier_uses(payments, "device_uses", "device_id")
    scored = with_scores(
        with_sliced_arrival_history(timeline, payments.drop("device_id"), config),
        config,
    )

    amount = F.col("amount")
    prior_count = F.col("prior_count")
    feature_exprs = {
        "size": _signed_log(amount),
        "is_micro": amount < config.micro_amount,
        "size_vs_mean": F.log1p(F.abs(amount)) - F.log1p(F.abs("prior_avg")),
        "experience": F.log1p(prior_count),
        "recent_count": F.col("recent_count"),
        "micro_count": F.col("micro_count"),
        "pause": _signed_log(F.col("gap_ms") / SECOND_MS),
        "distance": F.log1p("distance_km"),
        "speed": F.log1p("speed_kmh"),
        "changed_country": F.col("country") != F.col("prev_country"),
        "risky_country": F.col("country").isin(*config.risky_countries),
        "country_novelty": F.log1p(prior_count) - F.log1p("country_uses"),
        "device_novelty": F.log1p(prior_count) - F.log1p("device_uses"),
        "device_experience": F.log1p("device_uses"),
    }
    feature_cols = (
        F.coalesce(
            finite_or_null(feature_exprs[name].cast("double")), F.lit(0.0)
        ).alias(name)
        for name in FEATURES
    )
    id_cols = ("seq", "arrival_ms", "transaction_id", "account_id")
    return materialize(scored.select(*id_cols, "risk_score", *feature_cols))


def holdout_start(features: DataFrame, holdout_ms: int) -> int:
    """Return the start of the holdout period: ``holdout_ms`` before the latest arrival time."""
    return (features.agg(F.max("arrival_ms")).first()[0] or 0) - holdout_ms


def repartition_for_training(examples: DataFrame, num_rows: int) -> DataFrame:
    """Repartition and sort the examples by ``seq`` so that training is reproducible."""
    num_partitions = max(
        _MIN_TRAINING_PARTITIONS, num_rows // _TRAINING_ROWS_PER_PARTITION
    )
    return examples.repartition(num_partitions, "seq").sortWithinPartitions("seq")


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))
