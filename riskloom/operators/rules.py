"""The seven fraud rules, as column expressions over a payment and its history columns.

The same expressions run in the JVM for batch, replay and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, MINUTE_MS, RuleConfig
from riskloom.functions.numbers import round_half_up
from riskloom.functions.reuse import reusable
from riskloom.functions.values import list_where

# Format of the text after the rule name in each reason. Consumers match on it, so it stays fixed
# regardless of the configured windows; the default card testing lookback is five minutes, not ten.
REASON_FORMATS = {
    "HIGH_AMOUNT": "%.2f",
    "SPEND_DEVIATION": "%.2f_vs_avg_%.2f",
    "HIGH_RISK_COUNTRY": "%s",
    "GEO_VELOCITY": "%s->%s dist=%.0fkm time=%dmin implied_speed=%.0fkm/h",
    "CROSS_BORDER_RISK": "%s->%s",
    "VELOCITY": "%d_txns_in_5min",
    "CARD_TESTING": "%d_micro_txns_in_10min",
}
RULE_NAMES = tuple(REASON_FORMATS)


class Rule(NamedTuple):
    """A rule's trigger condition (never null), its points, and the values formatted into its reason."""

    name: str
    fires: Column
    points: Column
    evidence: tuple[Column, ...]

    @property
    def reason(self) -> Column:
        return F.format_string(
            f"{self.name}:{REASON_FORMATS[self.name]}", *self.evidence
        )


@reusable
def build_rules(config: RuleConfig = DEFAULT_RULES) -> tuple[Rule, ...]:
    """Build all rules, in the order used to sum their points and list their reasons."""
    builders = (
        high_amount,
        spend_deviation,
        high_risk_country,
        geo_velocity,
        cross_border_risk,
        velocity,
        card_testing,
    )
    return tuple(build(config) for build in builders)


def total_points(rules: Iterable[Rule]) -> Column:
    """Sum the points of the fired rules, without rounding or clamping."""
    return reduce(
        add, (F.when(rule.fires, rule.points).otherwise(0.0) for rule in rules)
    )


def fired_rule_reasons(rules: Iterable[Rule]) -> Column:
    """Return one reason string per fired rule, in rule order."""
    return list_where((rule.fires, rule.reason) for rule in rules)


def fired_rule_names(rules: Iterable[Rule]) -> Column:
    """Return the names of the fired rules, in alphabetical order."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return list_where((rule.fires, F.lit(rule.name)) for rule in sorted_rules)


def high_amount(config: RuleConfig) -> Rule:
    """Flag large amounts. An amount exactly at the threshold gets a reason but no points."""
    amount = F.col("amount")
    uncapped_points = (amount - config.high_amount) / config.high_amount_per_point
    points = F.least(uncapped_points, F.lit(config.high_amount_max_points))
    return Rule(
        "HIGH_AMOUNT", amount >= config.high_amount, points, (round_half_up(amount, 2),)
    )


def spend_deviation(config: RuleConfig) -> Rule:
    """Flag amounts far above the account's historical mean."""
    amount, mean = F.col("amount"), F.col("prior_avg")
    has_history = F.col("prior_count") >= config.deviation_min_history
    return Rule(
        "SPEND_DEVIATION",
        has_history & (amount > mean * config.deviation_factor),
        F.lit(config.deviation_points),
        (round_half_up(amount, 2), round_half_up(mean, 2)),
    )


def high_risk_country(config: RuleConfig) -> Rule:
    """Flag payments made in a high-risk country."""
    points = F.lit(config.risky_country_points)
    return Rule(
        "HIGH_RISK_COUNTRY",
        _is_risky_country("country", config),
        points,
        (F.col("country"),),
    )


def geo_velocity(config: RuleConfig) -> Rule:
    """Flag impossible travel: a border crossing with an implied speed above ``max_speed_kmh``."""
    return Rule(
        "GEO_VELOCITY",
        is_border_crossing(config) & (F.col("speed_kmh") > config.max_speed_kmh),
        F.lit(config.impossible_travel_points),
        (
            F.col("prev_country"),
            F.col("country"),
            round_half_up(F.col("distance_km"), 0),
            F.floor(F.col("gap_ms") / MINUTE_MS),
            round_half_up(F.col("speed_kmh"), 0),
        ),
    )


def cross_border_risk(config: RuleConfig) -> Rule:
    """Flag border crossings into or out of a high-risk country at a plausible speed."""
    either_risky = _is_risky_country("prev_country", config) | _is_risky_country(
        "country", config
    )
    return Rule(
        "CROSS_BORDER_RISK",
        is_border_crossing(config)
        & (F.col("speed_kmh") <= config.max_speed_kmh)
        & either_risky,
        F.lit(config.risky_border_points),
        (F.col("prev_country"), F.col("country")),
    )


def velocity(config: RuleConfig) -> Rule:
    """Flag a high payment count within a short time window."""
    recent_count = F.col("recent_count")
    steps = recent_count - (config.velocity_count - 1)
    points = F.least(
        steps * config.velocity_step_points, F.lit(config.velocity_max_points)
    )
    return Rule(
        "VELOCITY", recent_count >= config.velocity_count, points, (recent_count,)
    )


def card_testing(config: RuleConfig) -> Rule:
    """Flag a payment of any amount that closely follows several micro-payments."""
    micro_count = F.col("micro_count")
    points = F.lit(config.card_testing_points)
    return Rule(
        "CARD_TESTING", micro_count >= config.micro_count, points, (micro_count,)
    )


def is_border_crossing(config: RuleConfig) -> Column:
    """Check whether the previous payment was in another country, within the travel window.

    An empty country or a timestamp of 0 on the previous payment is treated as unknown.
    """
    prev_country = F.col("prev_country")
    is_known = (
        prev_country.isNotNull() & (prev_country != "") & (F.col("prev_timestamp") != 0)
    )
    in_travel_window = F.col("gap_ms").between(1, config.travel_window_ms - 1)
    return is_known & (prev_country != F.col("country")) & in_travel_window


def _is_risky_country(column: str, config: RuleConfig) -> Column:
    return F.col(column).isin(*config.risky_countries)
