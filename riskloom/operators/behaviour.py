"""Detection of account behaviour patterns that the default score does not cover.

All functions take unscored transactions, filter out unscorable rows and order by event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, MINUTE_MS, RuleConfig
from riskloom.functions.numbers import (
    exact_to_double,
    to_exact_parts,
    saturating_subtract,
)
from riskloom.functions.values import identifier_or_null, list_where
from riskloom.operators import rules
from riskloom.operators.history import account_timeline, with_history
from riskloom.operators.timeline import Timeline, ExactSum, count, earliest, latest
from riskloom.operators.validation import scorable
from riskloom.workspace import materialize

# Tolerance: an outlier must exceed its limit by more than half a cent.
OUTLIER_MARGIN = 0.005

CASHOUT_WINDOW_MS = 10 * MINUTE_MS


def unseen_country(transactions: DataFrame) -> DataFrame:
    """Find payments from a country that is new to an account with prior payments."""
    first_occurrences = _find_first_occurrences(
        transactions, "country", "known_countries"
    )
    return first_occurrences.select(
        "seq", "account_id", "country", "prior_count", "known_countries"
    )


def account_takeover(
    transactions: DataFrame, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Find high-amount payments from a device that is new to an account with prior payments."""
    normalized = transactions.withColumn("device_id", identifier_or_null("device_id"))
    return (
        _find_first_occurrences(normalized, "device_id", "known_devices")
        .where(rules.high_amount(config).fires)
        .select("seq", "account_id", "device_id", "amount", "known_devices")
    )


def personal_amount_outliers(
    transactions: DataFrame, num_stddevs: float = 3.0, min_history: int = 5
) -> DataFrame:
    """Find amounts more than ``num_stddevs`` standard deviations above the account's prior mean."""
    timeline = account_timeline(transactions)
    amount = F.col("amount")
    prior_count = F.col("prior_count")
    payments = timeline.sliced(scorable(transactions))
    hot_key_rows = timeline.stored_busy(payments, "amount")
    base_aggs = {"origin": earliest(amount), "prior_count": count()}
    payments, hot_key_rows = (
        df and timeline.with_earlier(df, hot_key_rows, **base_aggs)
        for df in (payments, hot_key_rows)
    )
    # Shift by the account's first amount to keep the sums small and avoid catastrophic cancellation.
    offset = amount - F.coalesce("origin", amount)
    sums = {
        "linear": ExactSum(to_exact_parts(offset)),
        "square": ExactSum(to_exact_parts(offset * offset)),
    }
    payments = timeline.with_earlier(payments, hot_key_rows, **sums)
    sum_offsets, sum_squares = (exact_to_double(F.col(name)) for name in sums)
    mean_offset = F.try_divide(sum_offsets, prior_count)
    variance = F.try_divide(sum_squares - sum_offsets * mean_offset, prior_count - 1)
    limit = (
        F.col("origin")
        + mean_offset
        + num_stddevs * F.sqrt(F.greatest(variance, F.lit(0.0)))
    )
    return (
        payments.withColumn("amount_limit", limit)
        .where(
            (prior_count >= min_history)
            & (amount > F.col("amount_limit") + OUTLIER_MARGIN)
        )
        .select("seq", "account_id", "amount", "amount_limit", "prior_count")
    )


def velocity_bursts(
    transactions: DataFrame, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return one row per run of consecutive payments that trigger the velocity rule."""
    velocity_hits = materialize(
        with_history(transactions, config)
        .where(rules.velocity(config).fires)
        .select(
            "account_id", "prior_count", "seq", "timestamp_ms", "amount", "merchant_id"
        )
    )
    timeline = Timeline(velocity_hits, "account_id", ["prior_count"])
    # Gaps and islands: payments in one burst have the same number of prior non-triggering payments.
    burst_id = F.col("prior_count") - F.col("fast_before")
    bursts = (
        timeline.with_earlier(timeline.sliced(velocity_hits), fast_before=count())
        .groupBy("account_id", burst_id.alias("burst"))
        .agg(
            F.min_by("seq", "prior_count").alias("first_seq"),
            F.min("timestamp_ms").alias("start_ms"),
            F.max("timestamp_ms").alias("end_ms"),
            F.count("*").alias("txns"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("merchant_id").alias("merchant_count"),
        )
    )
    return bursts.select(
        "first_seq",
        "account_id",
        "start_ms",
        "end_ms",
        "txns",
        "total_amount",
        "merchant_count",
    )


def card_testing_cashouts(
    transactions: DataFrame,
    config: RuleConfig = DEFAULT_RULES,
    window_ms: int = CASHOUT_WINDOW_MS,
) -> DataFrame:
    """Find large payments preceded by a series of card-testing probes within ``window_ms``.

    To avoid a range join, each large payment emits a marker event at the start of its window.
    Its probe count is the running count at the payment minus the running count at the marker.
    """
    timestamp = F.col("timestamp_ms")
    is_probe = F.col("amount") < config.micro_amount
    is_large = rules.high_amount(config).fires

    def build_event(kind: str, at_ms: Column) -> Column:
        is_payment = F.lit(kind != "marker").alias("is_payment")
        return F.struct(F.lit(kind).alias("kind"), at_ms.alias("at_ms"), is_payment)

    conditional_events = [
        (is_probe, build_event("probe", timestamp)),
        (is_large, build_event("large", timestamp)),
        (
            is_large,
            build_event("marker", saturating_subtract(timestamp, F.lit(window_ms))),
        ),
    ]
    events = scorable(transactions).select(
        "account_id",
        "seq",
        "amount",
        "merchant_id",
        F.inline(list_where(conditional_events)),
    )
    events = materialize(events.where(is_probe | is_large))
    is_probe_event, is_large_event, is_marker_event = (
        F.col("kind") == kind for kind in ("probe", "large", "marker")
    )
    timeline = Timeline(events, "account_id", ["at_ms", "is_payment", "seq", "kind"])
    running_counts = timeline.with_earlier(
        timeline.sliced(events),
        probes_before=count(is_probe_event),
        last_probe=latest(F.when(is_probe_event, F.struct("merchant_id"))),
    )
    running_counts = timeline.with_next(
        running_counts, "next_probe_ms", F.when(is_probe_event, F.col("at_ms"))
    )
    return (
        running_counts.where(~is_probe_event)
        .groupBy("seq", "account_id", "amount")
        .agg(
            (F.max("probes_before") - F.min("probes_before")).alias("probes"),
            F.max(F.when(is_marker_event, F.col("next_probe_ms"))).alias(
                "first_probe_ms"
            ),
            F.max(F.when(is_large_event, F.col("last_probe.merchant_id"))).alias(
                "probe_merchant_id"
            ),
        )
        .where(F.col("probes") >= config.micro_count)
    )


def travel_corridors(
    transactions: DataFrame, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Count rapid border crossings per country pair, and how many trigger the travel rules."""
    return (
        with_history(transactions, config)
        .where(rules.is_border_crossing(config))
        .groupBy(
            F.col("prev_country").alias("from_country"),
            F.col("country").alias("to_country"),
        )
        .agg(
            F.count("*").alias("crossings"),
            F.count_if(rules.geo_velocity(config).fires).alias("impossible"),
            F.count_if(rules.cross_border_risk(config).fires).alias("risky_border"),
            F.count_distinct("account_id").alias("account_count"),
            F.count_if("is_fraud").alias("labelled_fraud"),
        )
    )


def _find_first_occurrences(
    transactions: DataFrame, column: str, count_column: str
) -> DataFrame:
    """Find payments whose ``column`` value is new to the account, excluding its first payment.

    ``count_column`` names the output column holding the number of distinct prior values.
    """
    timeline = account_timeline(transactions)
    is_new = F.col("earlier_uses") == 0
    payments = timeline.sliced(scorable(transactions))
    payments = timeline.with_earlier_uses(payments, "earlier_uses", column)
    payments = timeline.with_earlier(
        payments, prior_count=count(), **{count_column: count(is_new)}
    )
    return payments.where(is_new & (F.col("prior_count") > 0))
