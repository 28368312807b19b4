"""Account history features for each payment, computed from prior payments in event-time order.

These are the inputs to the rules. :mod:`riskloom.operators.arrival` computes the same columns in
arrival order.

=================  ==========================================================================
``prior_count``    number of prior payments
``prior_avg``      mean prior amount; the payment's own amount if it is the first
``prev_country``   country of the previous payment, with its time in ``prev_timestamp``
``gap_ms``         time since the previous payment, with ``distance_km`` and ``speed_kmh``
``recent_count``   payments in the velocity window, among the last ``recent_limit`` payments
``micro_count``    micropayments in the micro window, among the last ``recent_limit`` payments
=================  ==========================================================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.geo import haversine_km, speed_kmh
from riskloom.functions.numbers import (
    LONG_MIN,
    exact_to_double,
    to_exact_parts,
    saturating_subtract,
)
from riskloom.functions.reuse import reusable
from riskloom.operators.timeline import (
    SLICE_COLUMN,
    RunningAggregate,
    Timeline,
    ExactSum,
    count,
    latest,
)
from riskloom.operators.validation import scorable
from riskloom.schemas import REQUIRED_FIELDS

EVENT_ORDER = ("timestamp_ms", "seq")


def account_timeline(transactions: DataFrame) -> Timeline:
    """Build a per-account timeline ordered by event time, then arrival sequence."""
    return Timeline(transactions, "account_id", EVENT_ORDER)


def with_history(
    transactions: DataFrame,
    config: RuleConfig = DEFAULT_RULES,
    ties: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return scorable payments with history columns. ``ties`` lists tiebreakers for equal timestamps."""
    history = AccountHistory(transactions, config, ties=ties)
    payments = history.with_recent(history.with_lifetime(history.payments), config)
    return payments.drop("_clock", SLICE_COLUMN)


class AccountHistory:
    """The steps of :func:`with_history`, for evaluating several ``configs`` with a single sort."""

    def __init__(
        self,
        transactions: DataFrame,
        *configs: RuleConfig,
        ties: Sequence[str] = ("seq",),
    ):
        # Clamp corrupt timestamps so that subtracting a range frame's width cannot overflow.
        min_timestamp = LONG_MIN + max(config.retention_ms for config in configs) + 1
        clamped = transactions.withColumn(
            "_clock", F.greatest("timestamp_ms", F.lit(min_timestamp))
        )
        self.timeline = Timeline(
            clamped, "account_id", ["_clock", "timestamp_ms", *ties]
        )
        self.payments = self.timeline.sliced(scorable(clamped))
        self.busy = self.timeline.stored_busy(self.payments, *REQUIRED_FIELDS)

    def with_lifetime(self, payments: DataFrame) -> DataFrame:
        """Add the history columns that do not depend on the rule config."""
        aggregates = {
            "prior_count": count(),
            **prior_payment_aggregates(to_exact_parts(F.col("amount"))),
        }
        return with_mean_and_travel(
            self.timeline.with_earlier(payments, self.busy, **aggregates)
        )

    def with_recent(self, payments: DataFrame, config: RuleConfig) -> DataFrame:
        """Add or replace ``recent_count`` and ``micro_count``."""
        limit = config.recent_limit
        if self.timeline.is_cut:
            entry = F.struct("_clock", "amount")
            payments = self.timeline.with_spillover(
                payments, "_spillover", entry, limit, self.busy
            )
        counts = {
            "recent_count": self._count_recent(
                limit, config.velocity_window_ms, float("inf")
            ),
            "micro_count": self._count_recent(
                limit, config.micro_window_ms, config.micro_amount
            ),
        }
        return payments.withColumns(counts).drop("_spillover")

    def _count_recent(
        self, limit: int, window_ms: int, amount_threshold: float
    ) -> Column:
        """Count how many of the last ``limit`` payments are in the window and below ``amount_threshold``.

        Spark recomputes a sliding frame for every row but updates an expanding frame incrementally,
        so this counts all prior rows and subtracts those outside the time window or row limit.
        """
        match_count = F.count(F.when(F.col("amount") < amount_threshold, 1))
        start = Window.unboundedPreceding
        row_window = self.timeline.window
        time_window = Window.partitionBy(*self.timeline.partition).orderBy("_clock")
        prior_count = match_count.over(row_window.rowsBetween(start, -1))
        over_limit_count = match_count.over(row_window.rowsBetween(start, -limit - 1))
        expired_count = match_count.over(
            time_window.rangeBetween(start, -window_ms - 1)
        )
        in_slice_count = (
            prior_count - F.greatest(over_limit_count, expired_count)
        ).cast("int")
        if not self.timeline.is_cut:
            return in_slice_count
        cutoff = F.col("_clock") - window_ms
        spillover = F.filter(
            "_spillover",
            lambda e: (e["amount"] < amount_threshold) & (e["_clock"] >= cutoff),
        )
        return in_slice_count + F.coalesce(F.array_size(spillover), F.lit(0))


def prior_payment_aggregates(
    amount_parts: Column,
) -> dict[str, RunningAggregate | ExactSum]:
    """Return the running aggregates required by :func:`with_mean_and_travel`, except ``prior_count``."""
    return {
        "prior_total": ExactSum(amount_parts),
        "prev_country": latest(F.col("country")),
        "prev_lat": latest(F.col("latitude")),
        "prev_lon": latest(F.col("longitude")),
        "prev_timestamp": latest(F.col("timestamp_ms")),
    }


def with_mean_and_travel(payments: DataFrame) -> DataFrame:
    """Add the mean prior amount and the time gap, distance and speed since the previous payment."""
    speed = speed_kmh(F.col("distance_km"), F.col("gap_ms"))
    return payments.withColumns(_mean_and_travel_columns()).withColumn(
        "speed_kmh", speed
    )


@reusable
def _mean_and_travel_columns() -> dict[str, Column]:
    return {
        "prior_avg": F.coalesce(
            F.try_divide(exact_to_double(F.col("prior_total")), "prior_count"), "amount"
        ),
        "gap_ms": saturating_subtract(F.col("timestamp_ms"), F.col("prev_timestamp")),
        "distance_km": haversine_km(
            *map(F.col, ("prev_lat", "prev_lon", "latitude", "longitude"))
        ),
    }
