"""Batch payment scoring: compute history columns, apply the rules and flag fraud."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.numbers import round_half_up
from riskloom.functions.reuse import reusable
from riskloom.functions.values import list_where
from riskloom.operators.arrival import with_arrival_history
from riskloom.operators.history import with_history
from riskloom.operators.rules import build_rules, fired_rule_reasons, total_points
from riskloom.schemas import REQUIRED_FIELDS

# The only input columns that arrival-order scoring reads.
ARRIVAL_INPUTS = ("seq", "arrival_ms", *REQUIRED_FIELDS)

SCORE_COLUMNS = (
    "txn_count_lifetime",
    "avg_amount_lifetime",
    "risk_score",
    "fraud_detected",
)


def score_by_event_time(
    transactions: DataFrame,
    config: RuleConfig = DEFAULT_RULES,
    ties: Sequence[str] = ("seq",),
) -> DataFrame:
    """Score each scorable payment against its account's history in event-time order."""
    return with_scores(with_history(transactions, config, ties), config)


def score_by_arrival(
    transactions: DataFrame,
    config: RuleConfig = DEFAULT_RULES,
    state: DataFrame | None = None,
    idle_ms: int | None = None,
) -> DataFrame:
    """Score each scorable payment against its history in arrival order, as the streaming job does."""
    return with_scores(
        with_arrival_history(transactions, config, state, idle_ms), config
    )


def with_scores(history_df: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``SCORE_COLUMNS`` and ``fraud_reasons`` to payments that already have history columns.

    ``fraud_detected`` uses the unrounded sum, so a stored score of 0.5 is not necessarily flagged.
    """
    points, columns = _score_columns(config)
    return history_df.withColumn("_points", points).withColumns(columns).drop("_points")


def rule_hits(history_df: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Return one row per payment and fired rule, with the unrounded points."""
    hits = list_where(
        (
            rule.fires,
            F.struct(F.lit(rule.name).alias("rule_name"), rule.points.alias("points")),
        )
        for rule in build_rules(config)
    )
    return history_df.select("seq", F.inline(hits))


@reusable
def _score_columns(config: RuleConfig) -> tuple[Column, dict[str, Column]]:
    rules = build_rules(config)
    points = F.col("_points")
    return total_points(rules), {
        "txn_count_lifetime": F.col("prior_count") + 1,
        "avg_amount_lifetime": round_half_up(F.col("prior_avg"), 2),
        "risk_score": round_half_up(points, 3),
        "fraud_detected": points >= config.alert_threshold,
        "fraud_reasons": fired_rule_reasons(rules),
    }
