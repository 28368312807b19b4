"""Test each rule and boundary against hand-calculated results. Each case uses a separate account."""

from collections import defaultdict

import pytest

from riskloom.config import RuleConfig
from riskloom.operators.scoring import score_by_arrival, score_by_event_time
from tests.made_up import (
    GIURGIU,
    LAGOS,
    LONDON,
    LOS_ANGELES,
    PARIS,
    RUSE,
    delivered,
    make_df,
    payment,
)

FIVE_NORMAL_PAYMENTS = [payment(600 * n) for n in range(5)]
FIVE_MICRO_PAYMENTS = [payment(10 * n, 1.0) for n in range(5)]

# Case name -> (input payments, expected (score, fraud flag, reasons) for the last payment).
CASES = {
    "high amount in a risky country": (
        [payment(0, 4999.99, LAGOS)],
        (0.55, True, ["HIGH_AMOUNT:4999.99", "HIGH_RISK_COUNTRY:NG"]),
    ),
    "just below the amount limit": ([payment(0, 1999.99)], (0.0, False, [])),
    "at the amount limit": (
        [payment(0, 2000.0)],
        (0.0, False, ["HIGH_AMOUNT:2000.00"]),
    ),
    "amount points have a ceiling": (
        [payment(0, 9500.0)],
        (0.4, False, ["HIGH_AMOUNT:9500.00"]),
    ),
    "rounds to the threshold but is below it": (
        [payment(0, 4499.99, LAGOS)],
        (0.5, False, ["HIGH_AMOUNT:4499.99", "HIGH_RISK_COUNTRY:NG"]),
    ),
    "exactly at the threshold": (
        [payment(0, 4500.0, LAGOS)],
        (0.5, True, ["HIGH_AMOUNT:4500.00", "HIGH_RISK_COUNTRY:NG"]),
    ),
    "country codes are case sensitive": ([payment(country="ng")], (0.0, False, [])),
    "five times the mean": (
        [*FIVE_NORMAL_PAYMENTS, payment(3000, 500.0)],
        (0.0, False, []),
    ),
    "above five times the mean": (
        [*FIVE_NORMAL_PAYMENTS, payment(3000, 500.01)],
        (0.2, False, ["SPEND_DEVIATION:500.01_vs_avg_100.00"]),
    ),
    "numbers have no grouping, exponent or negative zero": (
        [*(payment(600 * n, -0.001) for n in range(5)), payment(3000, 12345678.905)],
        (
            0.6,
            True,
            ["HIGH_AMOUNT:12345678.91", "SPEND_DEVIATION:12345678.91_vs_avg_0.00"],
        ),
    ),
    "too little history": (
        [*FIVE_NORMAL_PAYMENTS[:4], payment(3000, 1000.0)],
        (0.0, False, []),
    ),
    "impossible travel": (
        [payment(0), payment(180, place=LAGOS)],
        (
            0.85,
            True,
            [
                "HIGH_RISK_COUNTRY:NG",
                "GEO_VELOCITY:US->NG dist=8473km time=3min implied_speed=169454km/h",
            ],
        ),
    ),
    "fast within one country": (
        [payment(0), payment(60, place=LOS_ANGELES)],
        (0.0, False, []),
    ),
    "a possible flight": (
        [payment(0, place=LONDON), payment(1500, place=PARIS)],
        (0.0, False, []),
    ),
    "two countries at once": ([payment(0), payment(0, place=LONDON)], (0.0, False, [])),
    "at the end of the travel window": (
        [payment(0), payment(1800, place=LONDON)],
        (0.0, False, []),
    ),
    "from an unknown country": (
        [payment(0, country=""), payment(1, place=LONDON)],
        (0.0, False, []),
    ),
    "from an unknown time": (
        [payment(timestamp_ms=0), payment(place=LONDON, timestamp_ms=5)],
        (0.0, False, []),
    ),
    "into a risky country": (
        [payment(0, place=RUSE), payment(600, place=GIURGIU)],
        (0.55, True, ["HIGH_RISK_COUNTRY:RO", "CROSS_BORDER_RISK:BG->RO"]),
    ),
    "out of a risky country": (
        [payment(0, place=GIURGIU), payment(600, place=RUSE)],
        (0.3, False, ["CROSS_BORDER_RISK:RO->BG"]),
    ),
    "the same payment eleven times": (
        [payment()] * 11,
        (0.1, False, ["VELOCITY:10_txns_in_5min"]),
    ),
    "at most fifty count": (
        [payment(n) for n in range(60)],
        (0.5, True, ["VELOCITY:50_txns_in_5min"]),
    ),
    "probes at the edge of the window": (
        [*FIVE_MICRO_PAYMENTS, payment(300, 3.0)],
        (0.5, True, ["CARD_TESTING:5_micro_txns_in_10min"]),
    ),
    "a probe just outside the window": (
        [*FIVE_MICRO_PAYMENTS, payment(300.001, 3.0)],
        (0.0, False, []),
    ),
    "a probe more than fifty payments back": (
        [*FIVE_MICRO_PAYMENTS, *[payment(50, 2.0)] * 47],
        (0.5, True, ["VELOCITY:50_txns_in_5min"]),
    ),
    "card testing, then a cash-out": (
        [*(payment(10 * n, 1.0) for n in range(15)), payment(155, 3000.0)],
        (
            1.3,
            True,
            [
                "HIGH_AMOUNT:3000.00",
                "SPEND_DEVIATION:3000.00_vs_avg_1.00",
                "VELOCITY:15_txns_in_5min",
                "CARD_TESTING:15_micro_txns_in_10min",
            ],
        ),
    ),
}

SEQUENCES = {
    "spree": [payment(4 * n) for n in range(25)],
    "late after a gap": [payment(0), payment(100), payment(900), payment(200)],
    "late abroad": [payment(100), payment(50, place=LONDON), payment(110)],
}


def score_cases(spark, score_fn):
    accounts = {name: case[0] for name, case in CASES.items()} | SEQUENCES
    rows = delivered(
        {**row, "account_id": name} for name, rows in accounts.items() for row in rows
    )
    by_account = defaultdict(list)
    for row in score_fn(make_df(spark, rows)).orderBy("seq").collect():
        by_account[row.account_id].append(row)
    return by_account


@pytest.fixture(scope="module")
def by_event_time(spark):
    return score_cases(spark, score_by_event_time)


@pytest.fixture(scope="module")
def by_arrival(spark):
    return score_cases(spark, score_by_arrival)


@pytest.mark.parametrize("case", CASES)
def test_last_payment_matches_expected_result(by_event_time, by_arrival, case):
    for last_row in (by_event_time[case][-1], by_arrival[case][-1]):
        assert (
            last_row.risk_score,
            last_row.fraud_detected,
            last_row.fraud_reasons,
        ) == CASES[case][1]


def test_velocity_score_increases_per_payment_up_to_cap(by_event_time):
    burst_rows = by_event_time["spree"]
    assert [row.risk_score for row in burst_rows] == [0.0] * 10 + [
        0.1,
        0.2,
        0.3,
        0.4,
    ] + [0.5] * 11
    assert [row.txn_count_lifetime for row in burst_rows] == list(range(1, 26))


def test_late_payment_excludes_evicted_entries_in_arrival_order(
    by_event_time, by_arrival
):
    assert [row.recent_count for row in by_event_time["late after a gap"]] == [
        0,
        1,
        0,
        2,
    ]
    assert [row.recent_count for row in by_arrival["late after a gap"]] == [0, 1, 0, 1]


def test_late_payment_skips_geo_velocity_but_updates_last_location(
    by_event_time, by_arrival
):
    assert [row.risk_score for row in by_event_time["late abroad"]] == [0.6, 0.0, 0.0]
    assert [row.risk_score for row in by_arrival["late abroad"]] == [0.0, 0.0, 0.6]


def test_thresholds_windows_and_countries_are_configurable(spark):
    config = RuleConfig(
        risky_countries=("US",), micro_window_ms=600_000, alert_threshold=0.8
    )
    payments_df = make_df(spark, delivered([*FIVE_MICRO_PAYMENTS, payment(500, 3.0)]))
    last_row = score_by_event_time(payments_df, config).where("seq = 6").first()
    assert (last_row.risk_score, last_row.fraud_detected, last_row.recent_count) == (
        0.75,
        False,
        0,
    )


def test_risky_countries_can_be_empty(spark):
    payments_df = make_df(
        spark, delivered([payment(0, place=RUSE), payment(600, place=GIURGIU)])
    )
    scored_df = score_by_event_time(payments_df, RuleConfig(risky_countries=()))
    assert [row.risk_score for row in scored_df.collect()] == [0.0, 0.0]
