"""Evaluation of the rules against the payments' fraud labels.

``scored`` is the output of :mod:`riskloom.operators.scoring`, including the history columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, MINUTE_MS, RuleConfig
from riskloom.functions.numbers import round_half_up, sum_if, thousandths
from riskloom.functions.values import identifier_or_null, is_identifier
from riskloom.operators.cases import EPISODE_GAP_MS, with_episodes
from riskloom.operators.history import AccountHistory, account_timeline
from riskloom.operators.rules import (
    RULE_NAMES,
    build_rules,
    fired_rule_names,
    total_points,
)
from riskloom.operators.skew import look_up
from riskloom.operators.timeline import latest
from riskloom.workspace import materialize

TEN_MINUTE_CARD_TESTING = replace(DEFAULT_RULES, micro_window_ms=10 * MINUTE_MS)


def detection_report(scored: DataFrame) -> DataFrame:
    """Count alerted and missed payments per labelled pattern; alerts on ``none`` are false positives.

    An alert on any delivery of a payment counts for all its deliveries.
    """
    payments = materialize(
        scored.select(
            "seq",
            "fraud_detected",
            identifier_or_null("transaction_id").alias("transaction_id"),
            F.coalesce("fraud_pattern", F.lit("")).alias("fraud_pattern"),
        )
    )
    alerted_ids = _alerted_ids(payments).withColumn("id_alerted", F.lit(True))
    txn_count = F.count("*")
    alerted_count = F.count_if(F.col("fraud_detected") | F.col("id_alerted"))
    return (
        look_up(payments, alerted_ids, "transaction_id")
        .groupBy("fraud_pattern")
        .agg(
            txn_count.alias("txns"),
            alerted_count.alias("alerted"),
            (txn_count - alerted_count).alias("missed"),
            (alerted_count / txn_count).alias("alert_rate"),
        )
    )


def missed_frauds(scored: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Return labelled frauds with no alert on any delivery, along with the rules that did fire."""
    columns = [
        "seq",
        "transaction_id",
        "account_id",
        "amount",
        "fraud_pattern",
        "risk_score",
    ]
    fraud_or_flagged = materialize(
        scored.where(F.col("is_fraud") | F.col("fraud_detected")).select(
            *columns,
            fired_rule_names(build_rules(config)).alias("fired_rules"),
            "fraud_detected",
        )
    )
    unflagged = fraud_or_flagged.where(~F.col("fraud_detected"))
    missed = look_up(
        unflagged, _alerted_ids(fraud_or_flagged), "transaction_id", "left_anti"
    )
    return missed.select(*columns, "fired_rules")


def time_to_detect(scored: DataFrame, gap_ms: int = EPISODE_GAP_MS) -> DataFrame:
    """Compute the payment count, amount and time before the first alert per labelled fraud episode."""
    is_flagged = F.col("fraud_detected")
    timestamp = F.col("timestamp_ms")
    frauds = materialize(
        scored.where("is_fraud").select(
            "seq", "account_id", timestamp, "amount", is_flagged
        )
    )
    timeline = account_timeline(frauds)
    episodes = timeline.with_earlier(
        with_episodes(timeline, frauds, gap_ms),
        last_detected=latest(F.when(is_flagged, F.col("first_seq"))),
    )
    is_before_alert = ~is_flagged & ~F.col("last_detected").eqNullSafe(
        F.col("first_seq")
    )
    return episodes.groupBy("first_seq", "account_id").agg(
        F.count("*").alias("txns"),
        F.bool_or(is_flagged).alias("detected"),
        F.count_if(is_before_alert).alias("txns_before_alert"),
        sum_if(is_before_alert, F.col("amount")).alias("amount_before_alert"),
        (F.min(F.when(is_flagged, timestamp)) - F.min(timestamp)).alias("ms_to_alert"),
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall using each distinct score as the threshold.

    Scores have three decimal places, so the unpartitioned windows cover a few thousand rows at most.
    """
    counts_by_score = (
        scored.where(F.col("is_fraud").isNotNull())
        .groupBy(thousandths(F.col("risk_score")).cast("int").alias("threshold_milli"))
        .agg(
            F.count_if("is_fraud").alias("frauds"),
            F.count_if(~F.col("is_fraud")).alias("others"),
        )
    )
    cumulative_window = Window.orderBy(F.desc("threshold_milli"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_pos = F.sum("frauds").over(cumulative_window)
    false_pos = F.sum("others").over(cumulative_window)
    total_pos = F.sum("frauds").over(full_window)
    total_neg = F.sum("others").over(full_window)
    return counts_by_score.select(
        "threshold_milli",
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        (total_pos - true_pos).alias("false_neg"),
        (total_neg - false_pos).alias("true_neg"),
        (true_pos / (true_pos + false_pos)).alias("precision_rate"),
        F.try_divide(true_pos, total_pos).alias("recall_rate"),
    )


def rule_ablation(scored: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Count how often each rule fires and how many alerts would be lost without it, in one pass."""
    rules = build_rules(config)
    rule_points = scored.select(
        "is_fraud",
        "fraud_detected",
        *(F.when(rule.fires, rule.points).alias(rule.name) for rule in rules),
    )
    precomputed_rules = [
        r._replace(fires=F.col(r.name).isNotNull(), points=F.col(r.name)) for r in rules
    ]
    only_one_fired = sum(rule.fires.cast("int") for rule in precomputed_rules) == 1
    is_fraud = F.col("is_fraud")
    agg_exprs = []
    for rule in precomputed_rules:
        score_without_rule = total_points(
            other for other in precomputed_rules if other is not rule
        )
        is_alert_lost = F.col("fraud_detected") & (
            score_without_rule < config.alert_threshold
        )
        agg_exprs.append(
            F.struct(
                F.count_if(rule.fires).alias("fired"),
                F.count_if(rule.fires & is_fraud).alias("fired_on_fraud"),
                F.count_if(rule.fires & only_one_fired).alias("fired_alone"),
                F.count_if(is_alert_lost).alias("alerts_lost"),
                F.count_if(is_alert_lost & is_fraud).alias("fraud_alerts_lost"),
            ).alias(rule.name)
        )
    counts_by_rule = rule_points.agg(*agg_exprs).unpivot(
        [], list(RULE_NAMES), "rule_name", "tally"
    )
    return counts_by_rule.select("rule_name", "tally.*")


def find_changed_verdicts(
    transactions: DataFrame,
    candidate: RuleConfig,
    current: RuleConfig = DEFAULT_RULES,
    new_country_is_risky: bool = False,
) -> DataFrame:
    """Find payments flagged by exactly one of two rule sets. Both share a single shuffle and sort.

    If ``new_country_is_risky`` is set, the candidate's HIGH_RISK_COUNTRY rule fires on countries that
    are new to an account with prior payments, instead of on the configured list.
    """
    history = AccountHistory(transactions, current, candidate)
    payments = history.payments
    candidate_rules = build_rules(candidate)
    if new_country_is_risky:
        payments = history.timeline.with_earlier_uses(
            payments, "country_uses", "country", history.busy
        )
        is_new_country = (F.col("country_uses") == 0) & (F.col("prior_count") > 0)
        candidate_rules = [
            (
                rule._replace(fires=is_new_country)
                if rule.name == "HIGH_RISK_COUNTRY"
                else rule
            )
            for rule in candidate_rules
        ]
    payments = history.with_recent(history.with_lifetime(payments), current)
    payments = payments.withColumn("current", total_points(build_rules(current)))
    payments = history.with_recent(payments, candidate)
    payments = payments.withColumn("candidate", total_points(candidate_rules))
    was_flagged = F.col("current") >= current.alert_threshold
    is_flagged = F.col("candidate") >= candidate.alert_threshold
    return payments.where(was_flagged != is_flagged).select(
        "seq",
        "account_id",
        "is_fraud",
        round_half_up(F.col("current"), 3).alias("current_score"),
        round_half_up(F.col("candidate"), 3).alias("candidate_score"),
        F.when(is_flagged, "gained").otherwise("lost").alias("change_kind"),
    )


def _alerted_ids(scored: DataFrame) -> DataFrame:
    alerts = scored.where(F.col("fraud_detected") & is_identifier("transaction_id"))
    return alerts.select("transaction_id").distinct()
