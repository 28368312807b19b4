"""Single-pass approximate aggregations that shuffle only fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import ALLOWED_LATENESS_MS
from riskloom.functions.numbers import saturating_subtract
from riskloom.functions.times import utc_date
from riskloom.functions.values import header_value, is_identifier
from riskloom.operators.decode import accepted
from riskloom.operators.validation import scorable

PERCENTILES = (50, 95, 99)

# The rank error of an approximate percentile is at most its group's row count divided by this value.
PERCENTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

TRAFFIC_FIELDS = ("account_id", "card_id", "device_id", "merchant_id")

# A frequent-items sketch tracking k items over n rows has a count error below this factor times n / k.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 1024


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount percentiles of the scorable payments in each merchant category."""
    return (
        scorable(transactions)
        .groupBy("merchant_category")
        .agg(F.count("*").alias("n"), *_percentiles(F.col("amount")))
    )


def estimate_arrival_delay(
    decoded_df: DataFrame, allowed_lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Estimate arrival delay percentiles and count late arrivals for each sender's accepted messages."""
    delay = saturating_subtract(F.col("arrival_ms"), F.col("timestamp_ms"))
    return (
        accepted(decoded_df)
        .groupBy(header_value("source").alias("sender"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(delay > allowed_lateness_ms).alias("over_allowance"),
            *_percentiles(delay, suffix="_ms"),
        )
    )


def estimate_active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct account counts per arrival day."""
    daily_sketches = (
        scorable(transactions)
        .groupBy(utc_date(F.col("arrival_ms")).alias("arrival_day"))
        .agg(
            F.count("*").alias("txns"),
            F.hll_sketch_agg(F.xxhash64("account_id"), DISTINCT_SKETCH_BITS).alias(
                "accounts"
            ),
        )
    )

    def estimate_accounts_since(day_offset: int) -> Column:
        window = Window.orderBy(F.unix_date("arrival_day")).rangeBetween(day_offset, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("accounts").over(window))

    return daily_sketches.select(
        "arrival_day",
        "txns",
        F.hll_sketch_estimate("accounts").alias("day_accounts"),
        estimate_accounts_since(-6).alias("week_accounts"),
        estimate_accounts_since(Window.unboundedPreceding).alias("lifetime_accounts"),
    )


def find_heavy_hitters(
    transactions: DataFrame,
    fields: Sequence[str] = TRAFFIC_FIELDS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values of ``fields`` that occur in at least ``min_share`` of the scorable payments.

    Every value at or above the threshold is reported, and none below 90% of it. The count error is
    less than 5% of the threshold.
    """
    tolerance = min_share / 20
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    max_candidates = math.ceil(1 / (min_share - 2 * tolerance))

    def call_top_k(step: str, value: Column, size: int = max_tracked) -> Column:
        return F.call_function(f"approx_top_k_{step}", value, F.lit(size))

    top_k_df = (
        scorable(transactions)
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.count("*").alias("payments"),
            *(call_top_k("accumulate", F.col(f)).alias(f) for f in fields),
        )
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("payments").alias("payments"),
            *(call_top_k("combine", F.col(f)).alias(f) for f in fields),
        )
        .select(
            "payments",
            *(
                call_top_k("estimate", F.col(f), max_candidates).alias(f)
                for f in fields
            ),
        )
    )
    return (
        top_k_df.unpivot("payments", list(fields), "field_name", "top")
        .select(
            "payments", "field_name", F.inline("top").alias("field_value", "est_txns")
        )
        .where(is_identifier("field_value"))
        .where(F.col("est_txns") >= F.col("payments") * (min_share - tolerance))
        .drop("payments")
    )


def _percentiles(value: Column, suffix: str = "") -> list[Column]:
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx(value, fractions, PERCENTILE_ACCURACY)
    return [
        estimates[i].alias(f"p{percentile}{suffix}")
        for i, percentile in enumerate(PERCENTILES)
    ]
