import math
from collections import Counter, defaultdict

import pytest

from riskloom.operators import attacks
from riskloom.plans import backtests
from riskloom.plans.behaviour_sql import ACCOUNT_PROFILES
from riskloom.schemas import CITY, MERCHANT, PAYMENT
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.made_up import delivered, make_df, payment

HIGH_RISK_COUNTRIES = {"NG", "RO", "UA", "VN", "PK"}

# Each step is (offset from the anchor in ms, min amount, max amount, fraud pattern).
ATTACK_PATTERNS = {
    backtests.inject_geo_velocity: [
        (0, 0.01, 1999, "none"),
        (180_000, 800, 4000, "geo_velocity"),
    ],
    backtests.inject_card_testing: [
        *((10_000 * n, 0.01, 1.99, "card_testing") for n in range(15)),
        (155_000, 2000, 8000, "high_amount"),
    ],
    backtests.inject_rapid_succession: [
        (4000 * n, 50, 500, "rapid_succession") for n in range(25)
    ],
}


def load_scorable_rows(spark, data_dir):
    rows = (
        row.asDict()
        for row in read_table(spark, data_dir, "transactions").sort("seq").collect()
    )
    return list(filter(brute_force.is_scorable, rows))


def load_account_homes_and_cards(data_dir):
    sql = (
        f"SELECT account_id, home_country, home_city, card_id FROM ({ACCOUNT_PROFILES})"
    )
    return {account_id: profile for account_id, *profile in run_sql(data_dir, sql)}


def assert_near_expectation(count, expected):
    assert abs(count - expected) <= 4 * math.sqrt(expected) + 2


@pytest.mark.parametrize("plan", ATTACK_PATTERNS)
def test_injects_one_burst_per_anchor_matching_attack_pattern(spark, data_dir, plan):
    anchors = {row["seq"]: row for row in load_scorable_rows(spark, data_dir)[199::200]}
    profiles = load_account_homes_and_cards(data_dir)
    steps = ATTACK_PATTERNS[plan]
    categories = dict(
        run_sql(data_dir, "SELECT merchant_id, merchant_category FROM merchants")
    )
    cities = set(run_sql(data_dir, "SELECT country, city FROM cities"))

    injected = plan(spark, data_dir).collect()

    assert sorted(row[:2] for row in injected) == [
        (seq, n) for seq in anchors for n in range(len(steps))
    ]
    merchants_by_anchor = defaultdict(set)
    for row in injected:
        anchor, (offset_ms, min_amount, max_amount, pattern) = (
            anchors[row.anchor_seq],
            steps[row.step],
        )
        *home, card_id = profiles[anchor["account_id"]]
        assert (row.account_id, row.card_id) == (anchor["account_id"], card_id)
        assert row.timestamp_ms == anchor["timestamp_ms"] + offset_ms
        assert (row.fraud_pattern, row.is_fraud) == (pattern, pattern != "none")
        assert min_amount <= row.amount <= max_amount and row.amount == round(
            row.amount, 2
        )
        assert row.merchant_id in categories
        if pattern == "geo_velocity":
            assert (
                row.country in HIGH_RISK_COUNTRIES and (row.country, row.city) in cities
            )
        else:
            assert [row.country, row.city] == home
        if pattern == "card_testing":
            merchants_by_anchor[row.anchor_seq].add(row.merchant_id)
    assert all(
        [categories[m] for m in ids] == ["online_retail"]
        for ids in merchants_by_anchor.values()
    )


def test_bursts_are_complete_payments_and_deterministic_per_seed(spark, sample_dir):
    transactions, merchants, cities = (
        read_table(spark, sample_dir, name)
        for name in ("transactions", "merchants", "cities")
    )
    injected = attacks.generate_attack_bursts(transactions, merchants, cities).collect()
    repartitioned = (
        table.repartition(5) for table in (transactions, merchants, cities)
    )
    assert_same_rows(attacks.generate_attack_bursts(*repartitioned).collect(), injected)
    reseeded = attacks.generate_attack_bursts(
        transactions, merchants, cities, seed=1
    ).collect()

    generated_ids = [row.transaction_id for row in injected + reseeded]
    existing_ids = {
        row.transaction_id for row in transactions.select("transaction_id").collect()
    }
    assert len(set(generated_ids) - existing_ids) == len(generated_ids)
    assert all(any(row[name] is not None for row in injected) for name in PAYMENT.names)
    assert len({row.merchant_id for row in injected}) > len(injected) / 3


def test_empty_lookup_tables_produce_nulls(spark):
    transactions = make_df(spark, delivered([payment()]))
    empty_lookups = make_df(spark, [], MERCHANT), make_df(spark, [], CITY)
    injected = attacks.generate_attack_bursts(
        transactions, *empty_lookups, mix={"geo_velocity": 1}, every=1
    )
    rows = injected.sort("step").select("country", "merchant_id").collect()
    assert rows == [("US", None), (None, None)]
    outcome = attacks.evaluate_bursts(
        attacks.union_injected_payments(transactions, injected)
    )
    assert outcome.collect() == [(1, "a", "geo_velocity", 2, 0, None)]


def test_rules_detect_attacks_on_low_activity_accounts(spark, unruly_dir):
    transactions = make_df(
        spark, delivered(payment(account_id=f"a{n}") for n in range(30))
    )
    merchants, cities = (
        read_table(spark, unruly_dir, name) for name in ("merchants", "cities")
    )
    injected = attacks.generate_attack_bursts(transactions, merchants, cities, every=1)
    outcomes = attacks.evaluate_bursts(
        attacks.union_injected_payments(transactions, injected)
    ).collect()
    # The anchor counts as a recent payment, so rapid-succession alerts start at step 13.
    assert {row[2:] for row in outcomes} == {
        ("geo_velocity", 2, 1, 1),
        ("card_testing", 16, 11, 5),
        ("rapid_succession", 25, 12, 13),
    }


def test_backtest_mixes_attack_types_and_detects_high_frequency_bursts(spark, data_dir):
    anchors = [
        (row["seq"], row["account_id"])
        for row in load_scorable_rows(spark, data_dir)[199::200]
    ]
    outcomes = backtests.attack_backtest(spark, data_dir).collect()
    assert sorted(row[:2] for row in outcomes) == anchors
    for attack, burst_size in (
        ("geo_velocity", 2),
        ("card_testing", 16),
        ("rapid_succession", 25),
    ):
        bursts = [row for row in outcomes if row.attack == attack]
        assert_near_expectation(len(bursts), len(anchors) / 3)
        assert all(row.added_rows == burst_size for row in bursts)
    for row in outcomes:
        if max_first_alert_step := {"card_testing": 5, "rapid_succession": 14}.get(
            row.attack
        ):
            assert row.first_alert_step <= max_first_alert_step and row.alerted >= 11


def test_injects_single_frauds_at_expected_rates(spark, data_dir):
    pattern_specs = {
        "high_amount": (0.3, 2000, 9500),
        "unusual_country": (0.3, 500, 4000),
        "geo_velocity": (0.2, 500, 4000),
        "card_testing": (0.1, 0.01, 1.99),
        "rapid_succession": (0.1, 500, 4000),
    }
    originals = load_scorable_rows(spark, data_dir)
    profiles = load_account_homes_and_cards(data_dir)
    rows = backtests.inject_single_frauds(spark, data_dir).sort("seq").collect()

    for row, original in zip(rows, originals, strict=True):
        unchanged_cols = ("seq", "account_id", "timestamp_ms")
        if row.injected:
            _, min_amount, max_amount = pattern_specs[row.fraud_pattern]
            assert (
                row.is_fraud
                and min_amount <= row.amount <= max_amount
                and row.amount == round(row.amount, 2)
            )
            is_abroad = row.fraud_pattern in ("unusual_country", "geo_velocity")
            assert row.country in (
                HIGH_RISK_COUNTRIES if is_abroad else {profiles[row.account_id][0]}
            )
        else:
            unchanged_cols += ("amount", "country", "is_fraud", "fraud_pattern")
        assert [row[name] for name in unchanged_cols] == [
            original[name] for name in unchanged_cols
        ]
    injected_counts = Counter(row.fraud_pattern for row in rows if row.injected)
    assert_near_expectation(injected_counts.total(), 0.02 * len(rows))
    for pattern, (share, *_) in pattern_specs.items():
        assert_near_expectation(injected_counts[pattern], 0.02 * share * len(rows))
