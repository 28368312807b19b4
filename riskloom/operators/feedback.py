"""Analysis of payments and alerts using labels from manual review and chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import WEEK_MS
from riskloom.functions.numbers import saturating_subtract, sum_if
from riskloom.functions.times import utc_date
from riskloom.functions.values import is_identifier
from riskloom.operators.skew import look_up
from riskloom.operators.validation import scorable


def summarize_feedback(feedback: DataFrame) -> DataFrame:
    """Return the report count, deciding report and whether reports conflict, per transaction ID.

    The deciding report is the latest with a non-null outcome. Its fields are null if there is none.
    """
    outcome = F.col("confirmed_fraud")
    report = F.struct("reported_at", "feedback_id", "confirmed_fraud", "channel")
    return (
        feedback.where(is_identifier("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("feedback_id").alias("reports"),
            F.max(F.when(outcome.isNotNull(), report)).alias("deciding"),
            (~F.min(outcome).eqNullSafe(F.max(outcome))).alias("disputed"),
        )
        .select(
            "transaction_id",
            "reports",
            "deciding.feedback_id",
            "deciding.confirmed_fraud",
            "deciding.channel",
            "disputed",
        )
    )


def verdicts(feedback: DataFrame) -> DataFrame:
    """Return the ``verdict`` for each decided transaction ID; true means confirmed fraud."""
    decided = summarize_feedback(feedback.where(F.col("confirmed_fraud").isNotNull()))
    return decided.select("transaction_id", F.col("confirmed_fraud").alias("verdict"))


def with_verdict(
    payments: DataFrame, feedback: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each payment's ``verdict``; an inner join keeps only the payments that have one."""
    return look_up(payments, verdicts(feedback), "transaction_id", how)


def confirmed_frauds(payments: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the payments confirmed as fraud."""
    return look_up(
        payments, verdicts(feedback).where("verdict"), "transaction_id", "left_semi"
    )


def confirmed_alert_precision(scored: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute alert precision and the count and amount of missed confirmed fraud per arrival day."""
    is_flagged = F.col("fraud_detected")
    verdict = F.col("verdict")
    decided_count = F.count_if(is_flagged & verdict.isNotNull())
    confirmed_count = F.count_if(is_flagged & verdict)
    return (
        with_verdict(scored, feedback)
        .groupBy(utc_date(F.col("arrival_ms")).alias("arrival_day"))
        .agg(
            F.count_if(is_flagged).alias("alerts"),
            decided_count.alias("decided"),
            confirmed_count.alias("confirmed"),
            F.try_divide(confirmed_count, decided_count).alias("precision_rate"),
            F.count_if(~is_flagged & verdict).alias("missed"),
            sum_if(~is_flagged & verdict, F.col("amount")).alias("missed_amount"),
        )
    )


def common_points_of_purchase(
    transactions: DataFrame,
    feedback: DataFrame,
    lookback_ms: int = WEEK_MS,
    min_victims: int = 2,
) -> DataFrame:
    """Find merchants where at least ``min_victims`` accounts paid shortly before their first confirmed fraud."""
    payments = scorable(transactions)
    first_fraud_times = (
        confirmed_frauds(payments, feedback)
        .groupBy("account_id")
        .agg(F.min("timestamp_ms").alias("onset_ms"))
    )
    ms_before_fraud = saturating_subtract(F.col("onset_ms"), F.col("timestamp_ms"))
    return (
        look_up(
            payments.where(F.col("merchant_id").isNotNull()),
            first_fraud_times,
            "account_id",
        )
        .groupBy("merchant_id", "account_id")
        .agg(F.bool_or(ms_before_fraud.between(1, lookback_ms)).alias("exposed"))
        .groupBy("merchant_id")
        .agg(
            F.count_if("exposed").alias("exposed_victims"),
            F.count("*").alias("account_count"),
        )
        .where(F.col("exposed_victims") >= min_victims)
        .withColumn("victim_share", F.col("exposed_victims") / F.col("account_count"))
    )
