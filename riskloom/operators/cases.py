"""Grouping of alerts into investigation cases, and daily stratified sampling for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, MINUTE_MS, RuleConfig
from riskloom.functions.draws import DeterministicRandom
from riskloom.functions.numbers import saturating_subtract
from riskloom.functions.times import utc_date
from riskloom.functions.values import list_where
from riskloom.operators.history import account_timeline
from riskloom.operators.rules import RULE_NAMES, build_rules
from riskloom.operators.timeline import Timeline, latest
from riskloom.workspace import materialize

EPISODE_GAP_MS = 30 * MINUTE_MS


def with_episodes(
    timeline: Timeline, df: DataFrame, gap_ms: int = EPISODE_GAP_MS
) -> DataFrame:
    """Sessionize rows into episodes, adding the ``seq`` of each episode's first row as ``first_seq``.

    A new episode starts at an account's first row and after any gap longer than ``gap_ms``.
    """
    timestamp = F.col("timestamp_ms")
    df = timeline.with_earlier(timeline.sliced(df), _previous_ms=latest(timestamp))
    is_same_episode = saturating_subtract(timestamp, F.col("_previous_ms")) <= gap_ms
    start_seq = F.when(is_same_episode, None).otherwise(F.col("seq"))
    df = timeline.with_earlier(df, _last_opener=latest(start_seq))
    return df.withColumn("first_seq", F.coalesce(start_seq, "_last_opener")).drop(
        "_previous_ms", "_last_opener"
    )


def alert_cases(
    scored: DataFrame, config: RuleConfig = DEFAULT_RULES, gap_ms: int = EPISODE_GAP_MS
) -> DataFrame:
    """Return one case per account alert episode, with its total amount, peak score and fired rules."""
    rule_flags = (rule.fires.alias(rule.name) for rule in build_rules(config))
    alerts = materialize(
        scored.where("fraud_detected").select(
            "seq", "account_id", "timestamp_ms", "amount", "risk_score", *rule_flags
        )
    )
    rule_names = list_where(
        (F.bool_or(name), F.lit(name)) for name in sorted(RULE_NAMES)
    )
    return (
        with_episodes(account_timeline(alerts), alerts, gap_ms)
        .groupBy("first_seq", "account_id")
        .agg(
            F.min("timestamp_ms").alias("opened_ms"),
            F.max("timestamp_ms").alias("last_alert_ms"),
            F.count("*").alias("alerts"),
            F.sum("amount").alias("flagged_amount"),
            F.max("risk_score").alias("peak_risk"),
            rule_names.alias("rule_names"),
        )
    )


def sample_for_review(
    scored: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` payments per arrival day and alert status, with sampling weights.

    Each task emits only its top-ranked candidates, which avoids shuffling an entire stratum.
    """
    stratum_cols = ["arrival_day", "fraud_detected"]
    population = materialize(
        scored.select(
            utc_date(F.col("arrival_ms")).alias("arrival_day"), "fraud_detected", "seq"
        )
    )
    sampling_window = Window.partitionBy(*stratum_cols).orderBy(
        DeterministicRandom(seed, "seq").bits("review"), "seq"
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return (
        population.withColumn("draw_no", F.row_number().over(sampling_window))
        .where(F.col("draw_no") <= sample_size)
        .join(stratum_sizes, stratum_cols)
        .select(*stratum_cols, "draw_no", "seq", "stratum_size", weight.alias("weight"))
    )
