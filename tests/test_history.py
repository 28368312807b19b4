"""Compare event-time and arrival-order account history with the brute-force reference implementation."""

import pytest

from riskloom.config import DAY_MS, DEFAULT_RULES, RuleConfig
from riskloom.functions.numbers import LONG_MAX, LONG_MIN
from riskloom.operators.arrival import get_final_account_state, with_arrival_history
from riskloom.operators.history import with_history
from riskloom.operators.scoring import score_by_arrival, score_by_event_time
from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.workspace import materialize
from tests import brute_force
from tests.brute_force import HISTORY_COLUMNS
from tests.compare import assert_same_rows
from tests.made_up import (
    LAGOS,
    delivered,
    make_df,
    payment,
    make_edge_case_transactions,
)

ROWS = make_edge_case_transactions(700, seed=3)

CUSTOM_RULES = RuleConfig(
    recent_limit=4, micro_window_ms=900_000, velocity_window_ms=20_000
)

parametrize_rule_configs = pytest.mark.parametrize(
    "config", [DEFAULT_RULES, CUSTOM_RULES], ids=["default", "other"]
)


@parametrize_rule_configs
def test_event_time_history(spark, either_slicing, config):
    history = with_history(make_df(spark, ROWS), config).select(*HISTORY_COLUMNS)
    assert_same_rows(
        history.collect(),
        brute_force.history(brute_force.sort_scorable_by_event_time(ROWS), config),
    )


@parametrize_rule_configs
def test_arrival_history_with_expiry(spark, either_slicing, config):
    history = with_arrival_history(make_df(spark, ROWS), config, idle_ms=DAY_MS)
    assert_same_rows(
        history.select(*HISTORY_COLUMNS).collect(),
        brute_force.history(ROWS, config, DAY_MS),
    )


def test_resuming_from_saved_state_matches_full_history(spark, either_slicing):
    full_history = brute_force.history(ROWS)
    mid_burst_seq = next(
        seq for seq, *_, recent_count, _ in full_history if recent_count == 50
    )
    first_batch = [row for row in ROWS if row["seq"] < mid_burst_seq]
    second_batch = [row for row in ROWS if row["seq"] >= mid_burst_seq]

    state = materialize(
        get_final_account_state(with_arrival_history(make_df(spark, first_batch)))
    )
    resumed = with_arrival_history(make_df(spark, second_batch), state=state)

    expected = [row for row in full_history if row[0] >= mid_burst_seq]
    assert_same_rows(resumed.select(*HISTORY_COLUMNS).collect(), expected)
    full_run_state = get_final_account_state(
        with_arrival_history(make_df(spark, ROWS))
    ).collect()
    updated_ids = {
        row["account_id"] for row in second_batch if brute_force.is_scorable(row)
    }
    assert_same_rows(
        get_final_account_state(resumed).collect(),
        [r for r in full_run_state if r[0] in updated_ids],
    )


@pytest.mark.parametrize("score", [score_by_event_time, score_by_arrival])
def test_scoring_handles_extreme_values(spark, score):
    rows = [
        payment(amount=1e308, timestamp_ms=LONG_MIN),
        payment(amount=1e308, place=LAGOS),
        payment(amount=-1e308, timestamp_ms=LONG_MAX, latitude=1e308),
    ]
    scored = score(make_df(spark, delivered(rows))).orderBy("seq").collect()
    assert [(row.risk_score, row.recent_count) for row in scored] == [
        (0.4, 0),
        (0.65, 0),
        (0.0, 0),
    ]


def test_history_when_slice_size_exceeds_recent_limit(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 8 * 70)
    rows = [
        {**row, "account_id": "busy"}
        for row in make_edge_case_transactions(1500, seed=3)
    ]
    orderings = {
        with_history: brute_force.sort_scorable_by_event_time(rows),
        with_arrival_history: rows,
    }
    for add_history, ordered_rows in orderings.items():
        history = add_history(make_df(spark, rows)).select(*HISTORY_COLUMNS)
        assert_same_rows(history.collect(), brute_force.history(ordered_rows))


def test_means_and_scores_are_independent_of_slicing_and_batching(spark, configure):
    amounts = {
        "tie": [1049.99] * 4000 + [5249.95],
        "extreme": [1e300, 0.001, -1e300, 3e15, 1e-7] * 200,
    }
    rows = delivered(
        payment(600 * n, amount, account_id=account)
        for account in amounts
        for n, amount in enumerate(amounts[account])
    )
    payments = make_df(spark, rows)

    def collect_scores(scored):
        return sorted(
            scored.select("seq", "prior_avg", "risk_score", "fraud_detected").collect()
        )

    baseline = collect_scores(score_by_event_time(payments))
    assert baseline[4000].prior_avg == 1049.99 and baseline[4004].prior_avg == 0.001 / 3
    for hot_key_rows in (10_000, 900, 333):
        configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
        state = materialize(
            get_final_account_state(
                with_arrival_history(make_df(spark, rows[: hot_key_rows // 3]))
            )
        )
        assert collect_scores(score_by_event_time(payments)) == baseline
        resumed = score_by_arrival(
            make_df(spark, rows[hot_key_rows // 3 :]), state=state
        )
        assert collect_scores(resumed) == baseline[hot_key_rows // 3 :]


@pytest.mark.parametrize("score", [score_by_event_time, score_by_arrival])
def test_mean_preserves_precision_for_tiny_amounts(spark, either_slicing, score):
    amounts = (1e-20, 6e-18, 1.23456789e-15, 1e-300)
    rows = [
        payment(600 * n, amount, account_id=str(amount))
        for amount in amounts
        for n in range(60)
    ]
    for row in score(make_df(spark, delivered(rows))).collect():
        assert (row.prior_avg, row.risk_score) == (
            pytest.approx(row.amount, rel=1e-12, abs=0),
            0,
        )
