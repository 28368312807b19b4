"""Backtesting: inject labelled synthetic attacks into historical data and measure rule detection.

Each attack takes its account and start time from an existing payment, called its anchor. Random
values are derived from the seed and the row's key, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, MINUTE_MS, SECOND_MS, RuleConfig
from riskloom.functions.draws import DeterministicRandom
from riskloom.functions.numbers import saturating_subtract
from riskloom.functions.times import iso_time
from riskloom.functions.values import large_literal
from riskloom.operators.profiles import account_profiles
from riskloom.operators.scoring import score_by_event_time
from riskloom.operators.skew import look_up
from riskloom.operators.timeline import with_global_row_index
from riskloom.operators.validation import scorable
from riskloom.schemas import LOCATION, MERCHANT, PAYMENT
from riskloom.workspace import materialize

# Countries that simulated foreign payments originate from.
ATTACK_COUNTRIES = ("NG", "RO", "UA", "VN", "PK")

# Merchant category targeted by card-testing probes.
CARD_TESTING_CATEGORY = "online_retail"

ANCHOR_SPACING = 200
SINGLE_FRAUD_RATE = 0.02


class AttackStep(NamedTuple):
    """One payment in an attack burst. Defaults to the account's home location and a random merchant."""

    after_ms: int
    low: float
    high: float
    fraud_pattern: str
    abroad: bool = False
    at_probed_merchant: bool = False


class SingleFraud(NamedTuple):
    """Sampling weight, amount range and location of a single-payment fraud pattern."""

    weight: float
    low: float
    high: float
    abroad: bool = False


SINGLE_FRAUDS = {
    "high_amount": SingleFraud(30, 2000, 9500),
    "unusual_country": SingleFraud(30, 500, 4000, abroad=True),
    "geo_velocity": SingleFraud(20, 500, 4000, abroad=True),
    "card_testing": SingleFraud(10, 0.01, 1.99),
    "rapid_succession": SingleFraud(10, 500, 4000),
}


def geo_velocity_burst() -> list[AttackStep]:
    """Build a burst of one normal payment at home and a large one abroad three minutes later."""
    return [
        AttackStep(0, 10, 200, "none"),
        AttackStep(3 * MINUTE_MS, 800, 4000, "geo_velocity", abroad=True),
    ]


def card_testing_burst(probes: int = 15) -> list[AttackStep]:
    """Build a burst of micro-payments ten seconds apart at one online merchant, then a large purchase."""
    probe = AttackStep(0, 0.01, 1.99, "card_testing", at_probed_merchant=True)
    cash_out = AttackStep((10 * probes + 5) * SECOND_MS, 2000, 8000, "high_amount")
    return [
        *(probe._replace(after_ms=10 * n * SECOND_MS) for n in range(probes)),
        cash_out,
    ]


def rapid_succession_burst(num_payments: int = 25) -> list[AttackStep]:
    """Build a burst of payments four seconds apart at random merchants."""
    return [
        AttackStep(4 * n * SECOND_MS, 50, 500, "rapid_succession")
        for n in range(num_payments)
    ]


BURSTS = {
    "geo_velocity": geo_velocity_burst(),
    "card_testing": card_testing_burst(),
    "rapid_succession": rapid_succession_burst(),
}
ATTACK_MIX = {"geo_velocity": 0.33, "card_testing": 0.33, "rapid_succession": 0.34}

_STEPS_BY_ATTACK_TYPE = """map<string, array<struct<step: int, after_ms: bigint, low: double, high: double,
    fraud_pattern: string, abroad: boolean, at_probed_merchant: boolean>>>"""
_FRAUD_BY_PATTERN_TYPE = (
    "map<string, struct<low: double, high: double, abroad: boolean>>"
)


def pick_anchors(transactions: DataFrame, every: int = ANCHOR_SPACING) -> DataFrame:
    """Select every ``every``-th scorable payment in arrival order."""
    payments = scorable(transactions).select(
        "seq", "arrival_ms", "account_id", "timestamp_ms"
    )
    return (
        with_global_row_index(payments, "position", ["seq"])
        .where((F.col("position") + 1) % every == 0)
        .select(
            F.col("seq").alias("anchor_seq"), "arrival_ms", "account_id", "timestamp_ms"
        )
    )


def generate_attack_bursts(
    transactions: DataFrame,
    merchants: DataFrame,
    cities: DataFrame | None = None,
    mix: Mapping[str, float] = ATTACK_MIX,
    bursts: Mapping[str, list[AttackStep]] = BURSTS,
    every: int = ANCHOR_SPACING,
    seed: int = 0,
) -> DataFrame:
    """Generate one burst of labelled payments per anchor, sampling the attack type from ``mix``.

    Rows have the full payment schema plus ``anchor_seq``, ``attack``, ``step`` and the anchor's
    arrival time. ``cities`` is required if any step is abroad. Merchant or location fields are
    null if there is no merchant or city to sample from.
    """
    anchors = materialize(pick_anchors(transactions, every))
    steps_by_attack = {
        attack: [
            {"step": index, **step._asdict()}
            for index, step in enumerate(bursts[attack])
        ]
        for attack in mix
    }
    burst_rng = DeterministicRandom(seed, "anchor_seq")
    step_rng = DeterministicRandom(seed, "anchor_seq", "attack", "step")
    victim_transactions = transactions.join(
        anchors.select("account_id"), "account_id", "semi"
    )
    steps_df = (
        look_up(
            anchors,
            _get_account_defaults(victim_transactions),
            "account_id",
            "inner",
            spread_by="anchor_seq",
        )
        .withColumn("attack", burst_rng.choice("attack", mix))
        .select(
            "*",
            F.inline(
                large_literal(steps_by_attack, _STEPS_BY_ATTACK_TYPE)[F.col("attack")]
            ),
        )
    )
    all_merchants = merchants.select(*MERCHANT.names)
    steps_df = _with_random_row(steps_df, "merchant", all_merchants, step_rng)
    merchant = F.col("merchant")
    location = F.col("home")
    if any(step.at_probed_merchant for attack in mix for step in bursts[attack]):
        online_merchants = all_merchants.where(
            F.col("merchant_category") == CARD_TESTING_CATEGORY
        )
        steps_df = _with_random_row(steps_df, "shop", online_merchants, burst_rng)
        merchant = F.when(F.col("at_probed_merchant"), F.col("shop")).otherwise(
            merchant
        )
    if any(step.abroad for attack in mix for step in bursts[attack]):
        if cities is None:
            raise ValueError("attacks from abroad need cities")
        steps_df = _with_random_row(
            steps_df, "hideout", _get_attack_locations(cities), step_rng
        )
        location = F.when(F.col("abroad"), F.col("hideout")).otherwise(location)
    return _steps_to_payments(
        steps_df.withColumns({"merchant": merchant, "place": location}), step_rng
    )


def union_injected_payments(transactions: DataFrame, injected: DataFrame) -> DataFrame:
    """Union real and injected payments. ``seq`` is null for injected rows, ``attack`` for real ones."""
    return transactions.unionByName(injected, allowMissingColumns=True)


def evaluate_bursts(
    combined: DataFrame, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Score the output of :func:`union_injected_payments` and count flagged payments per burst."""
    scored = score_by_event_time(combined, config, ties=("anchor_seq", "step", "seq"))
    is_injected = F.col("anchor_seq").isNotNull()
    burst_alerts = (
        scored.where(is_injected & F.col("fraud_detected"))
        .groupBy("anchor_seq")
        .agg(
            F.count("*").cast("int").alias("alerted"),
            F.min("step").alias("first_alert_step"),
        )
    )
    return (
        combined.where(is_injected)
        .groupBy("anchor_seq", "account_id", "attack")
        .agg(F.count("*").cast("int").alias("added_rows"))
        .join(burst_alerts, "anchor_seq", "left")
        .fillna({"alerted": 0})
    )


def inject_single_frauds(
    transactions: DataFrame,
    cities: DataFrame,
    rate: float = SINGLE_FRAUD_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return scorable payments with a fraction ``rate`` rewritten as fraud and marked ``injected``."""
    rng = DeterministicRandom(seed, "seq")
    payments = scorable(transactions).withColumn(
        "injected", rng.uniform("chosen") < rate
    )
    weights = {pattern: fraud.weight for pattern, fraud in SINGLE_FRAUDS.items()}
    fraud_specs = large_literal(
        {name: spec._asdict() for name, spec in SINGLE_FRAUDS.items()},
        _FRAUD_BY_PATTERN_TYPE,
    )
    home_locations = _get_account_defaults(transactions).select("account_id", "home")
    sampled = look_up(payments.where("injected"), home_locations, "account_id", "inner")
    location = F.when(F.col("kind.abroad"), F.col("hideout")).otherwise(F.col("home"))
    frauds = (
        _with_random_row(sampled, "hideout", _get_attack_locations(cities), rng)
        .withColumn("fraud_pattern", rng.choice("pattern", weights))
        .withColumn("kind", fraud_specs[F.col("fraud_pattern")])
        .withColumns(
            {
                "is_fraud": F.lit(True),
                "amount": rng.amount("amount", F.col("kind.low"), F.col("kind.high")),
                **{name: location[name] for name in LOCATION.names},
            }
        )
    )
    return payments.where(~F.col("injected")).union(frauds.select(*payments.columns))


def _get_account_defaults(transactions: DataFrame) -> DataFrame:
    home = F.struct("home_country", "home_city", "home_lat", "home_lon").cast(LOCATION)
    return account_profiles(transactions).select(
        "account_id", "card_id", "device_id", home.alias("home")
    )


def _get_attack_locations(cities: DataFrame) -> DataFrame:
    return cities.where(F.col("country").isin(*ATTACK_COUNTRIES)).select(
        *LOCATION.names
    )


def _with_random_row(
    df: DataFrame, name: str, pool: DataFrame, rng: DeterministicRandom
) -> DataFrame:
    """Add a uniformly sampled row of ``pool`` as the struct column ``name``; null if ``pool`` is empty."""
    pool_size = pool.count()
    indexed_pool = with_global_row_index(pool, "_ticket", pool.columns, pool_size)
    indexed_pool = indexed_pool.select("_ticket", F.struct(*pool.columns).alias(name))
    keyed_df = df.withColumn("_ticket", rng.index(name, pool_size))
    return keyed_df.join(indexed_pool, "_ticket", "left").drop("_ticket")


def _steps_to_payments(steps_df: DataFrame, rng: DeterministicRandom) -> DataFrame:
    timestamp = saturating_subtract(F.col("timestamp_ms"), -F.col("after_ms"))
    id_parts = ("anchor_seq", "step", rng.bits("transaction"))
    return (
        steps_df.select("*", "merchant.*", "place.*")
        .withColumns(
            {
                "transaction_id": F.format_string("injected-%d-%d-%016x", *id_parts),
                "amount": rng.amount("amount", F.col("low"), F.col("high")),
                "currency": F.lit("USD"),
                "transaction_type": F.lit("purchase"),
                "timestamp_ms": timestamp,
                "event_time": iso_time(timestamp),
                "is_fraud": F.col("fraud_pattern") != "none",
                # This IP range is reserved for documentation, so it cannot match a real host.
                "ip_address": F.format_string(
                    "203.0.113.%d", rng.index("address", 254) + 1
                ),
                "session_id": F.format_string("SES_%016X", rng.bits("session")),
            }
        )
        .select("anchor_seq", "attack", "step", "arrival_ms", *PAYMENT.names)
    )
