"""Reports on scored payments. The three standard reports run SQL against a named table or view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import sum_if, thousandths
from riskloom.functions.times import utc_date

SCORES_VIEW = "fraud_scores"

# Exclusive upper bounds of the score bins. A score of 0 has its own bin; the last bin is unbounded.
DRIFT_BIN_UPPER_BOUNDS = (0.25, 0.5, 1.0)
DRIFT_SMOOTHING = 0.5

_RECENT_ALERTS_SQL = """
SELECT seq, row_number() OVER (ORDER BY detection_ts DESC, seq DESC) AS recency,
       coalesce(transaction_id, '') AS transaction_id, account_id, amount, country,
       risk_score, fraud_reasons, detection_ts
FROM (SELECT * FROM IDENTIFIER(:scores) WHERE fraud_detected
      ORDER BY detection_ts DESC, seq DESC LIMIT :alerts)
"""

# The mean is computed in integer thousandths and rounded half up to avoid floating-point error.
_FRAUD_BY_COUNTRY_SQL = """
SELECT country, total, fraud_count, ((2 * thousandths + total) DIV (2 * total)) / 1000D AS avg_risk,
       row_number() OVER (ORDER BY fraud_count DESC, country) AS list_position
FROM (SELECT country, count(*) AS total, count_if(fraud_detected) AS fraud_count,
             sum(CAST(rint(risk_score * 1000) AS BIGINT)) AS thousandths
      FROM IDENTIFIER(:scores) GROUP BY country)
ORDER BY fraud_count DESC, country
"""

_ACCOUNT_RISK_PROFILE_SQL = """
SELECT account_id, count(*) AS total_txns, count_if(fraud_detected) AS fraud_txns,
       max(risk_score) AS peak_risk
FROM IDENTIFIER(:scores)
GROUP BY account_id
HAVING fraud_txns > 0
"""


def register_scores(scored_df: DataFrame, view_name: str = SCORES_VIEW) -> str:
    """Register batch or streaming scores as a temporary view and return its name."""
    scored_df.createOrReplaceTempView(view_name)
    return view_name


def recent_alerts(
    spark: SparkSession, table_name: str = SCORES_VIEW, limit: int = 20
) -> DataFrame:
    """Return the most recently detected alerts, ranked newest first."""
    return spark.sql(_RECENT_ALERTS_SQL, {"scores": table_name, "alerts": limit})


def fraud_by_country(spark: SparkSession, table_name: str = SCORES_VIEW) -> DataFrame:
    """Return the payment count, alert count and mean score per country, most alerts first."""
    return spark.sql(_FRAUD_BY_COUNTRY_SQL, {"scores": table_name})


def account_risk_profile(
    spark: SparkSession, table_name: str = SCORES_VIEW
) -> DataFrame:
    """Return the payment count, alert count and maximum score of each account with an alert."""
    return spark.sql(_ACCOUNT_RISK_PROFILE_SQL, {"scores": table_name})


def pattern_counts(payments: DataFrame) -> DataFrame:
    """Count the payments labelled as fraud, per pattern. Also supports streaming input."""
    return (
        payments.where("is_fraud").groupBy("fraud_pattern").agg(F.count("*").alias("n"))
    )


def daily_risk_rollup(scored_df: DataFrame) -> DataFrame:
    """Aggregate volume, alerts and risk by day, country and category, with subtotals and a grand total.

    ``detail_level`` is the number of dimensions that a row is grouped by.
    """
    is_flagged = F.col("fraud_detected")
    dimensions = ("event_day", "country", "merchant_category")
    # Pre-aggregate at the finest grain so the rollup expands aggregated rows instead of raw payments.
    aggregated_df = scored_df.groupBy(
        utc_date(F.col("timestamp_ms")).alias("event_day"),
        "country",
        F.coalesce("merchant_category", F.lit("")).alias("merchant_category"),
        F.when(is_flagged, F.col("account_id")).alias("alerted_account"),
    ).agg(
        F.count("*").alias("payments"),
        F.count_if(is_flagged).alias("alerts"),
        sum_if(is_flagged, F.col("amount")).alias("amount"),
        F.sum(thousandths(F.col("risk_score"))).alias("thousandths"),
    )
    detail_level = sum(
        1 - F.grouping(dimension).cast("int") for dimension in dimensions
    )
    rollup_df = aggregated_df.rollup(*dimensions).agg(
        F.sum("payments").alias("total"),
        F.sum("alerts").alias("fraud_count"),
        F.count_distinct("alerted_account").alias("alerted_accounts"),
        F.sum("amount").alias("flagged_amount"),
        (F.sum("thousandths") / F.sum("payments") / 1000).alias("avg_risk"),
        detail_level.alias("detail_level"),
    )
    return rollup_df.where(F.col("total") > 0).select(
        "detail_level", *rollup_df.columns[:-1]
    )


def merchant_risk_ranking(
    scored_df: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` merchants by alert count in each category of the merchant table."""
    rank_window = Window.partitionBy("merchant_category").orderBy(
        F.desc("fraud_count"), "total", "merchant_id"
    )
    alert_counts = (
        scored_df.groupBy("merchant_id")
        .agg(
            F.count("*").alias("total"),
            F.count_if("fraud_detected").alias("fraud_count"),
        )
        .where(F.col("fraud_count") > 0)
    )
    return (
        merchants.select("merchant_id", "merchant_name", "merchant_category")
        .join(alert_counts, "merchant_id")
        .withColumn("alert_rate", F.col("fraud_count") / F.col("total"))
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .where(F.col("risk_rank") <= top_n)
    )


def score_drift(scored_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each arrival day's scores against all days."""
    score = F.col("risk_score")
    bin_id = sum(
        ((score >= bound).cast("int") for bound in DRIFT_BIN_UPPER_BOUNDS),
        (score > 0).cast("int"),
    )
    bin_ids = range(len(DRIFT_BIN_UPPER_BOUNDS) + 2)
    daily_counts = (
        scored_df.select(
            utc_date(F.col("arrival_ms")).alias("arrival_day"), bin_id.alias("band")
        )
        .groupBy("arrival_day")
        .agg(
            F.count("*").alias("total"),
            F.array(*(F.count_if(F.col("band") == i) for i in bin_ids)).alias(
                "band_counts"
            ),
        )
    )
    global_window = Window.partitionBy()
    total = F.col("total")
    total_smoothing = DRIFT_SMOOTHING * len(bin_ids)
    psi = F.lit(0.0)
    for i in bin_ids:
        bin_count = F.col("band_counts")[i]
        daily_share = (bin_count + DRIFT_SMOOTHING) / (total + total_smoothing)
        baseline_share = (F.sum(bin_count).over(global_window) + DRIFT_SMOOTHING) / (
            F.sum(total).over(global_window) + total_smoothing
        )
        psi += (daily_share - baseline_share) * F.log(daily_share / baseline_share)
    return daily_counts.withColumn("drift", psi)
