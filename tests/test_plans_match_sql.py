"""Compare every deterministic plan with its DuckDB reference query on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.plans import (
    all_plans,
    behaviour_sql,
    evaluation_sql,
    ingest_sql,
    investigation_sql,
    monitoring_sql,
    reports_sql,
    scoring_sql,
    streams_sql,
    tables_sql,
)
from tests.compare import assert_matches_sql
from tests.conftest import SMALL_BATCH_SETTINGS

STATEMENTS = {
    "score_transactions": scoring_sql.EVENT_TIME_SCORES,
    "score_arrival_order": scoring_sql.ARRIVAL_ORDER_SCORES,
    "lifetime_spend_features": scoring_sql.LIFETIME_SPEND,
    "travel_features": scoring_sql.TRAVEL,
    "recent_activity_features": scoring_sql.RECENT_ACTIVITY,
    "rule_hits": scoring_sql.RULE_HITS,
    "explain_scores": scoring_sql.REASONS,
    "account_state_snapshot": scoring_sql.ACCOUNT_STATE,
    "enriched_feed": scoring_sql.ENRICHED_FEED,
    "alert_feed": scoring_sql.ALERT_FEED,
    "versioned_alerts": scoring_sql.VERSIONED_ALERTS_WITHOUT_CLOCK,
    "sample_alert": scoring_sql.OLDEST_ALERT,
    "recent_alerts": reports_sql.RECENT_ALERTS,
    "fraud_by_country": reports_sql.FRAUD_BY_COUNTRY,
    "account_risk_profile": reports_sql.ACCOUNT_RISK_PROFILE,
    "pattern_counts": reports_sql.PATTERN_COUNTS,
    "daily_risk_rollup": reports_sql.DAILY_RISK_ROLLUP,
    "merchant_risk_ranking": reports_sql.MERCHANT_RISK_RANKING,
    "score_drift": reports_sql.SCORE_DRIFT,
    "parse_raw_messages": ingest_sql.PARSED_MESSAGES,
    "quarantine_messages": ingest_sql.QUARANTINED_MESSAGES,
    "replay_dead_letters": ingest_sql.DEAD_LETTER_OUTCOMES,
    "validate_strict_schema": ingest_sql.CONTRACT_VIOLATIONS,
    "event_time_audit": ingest_sql.EVENT_TIME_AUDIT,
    "dedupe_transactions": ingest_sql.FIRST_DELIVERIES,
    "payload_field_drift": ingest_sql.PAYLOAD_FIELD_USE,
    "rebuild_score_table": tables_sql.REBUILT_SCORES,
    "upsert_score_table": tables_sql.CURRENT_SCORES_SQL,
    "score_table_snapshots": tables_sql.WEEKLY_SNAPSHOTS_SQL,
    "read_committed_scores": tables_sql.COMMITTED_SNAPSHOTS_SQL,
    "recover_score_table": tables_sql.RECOVERED_MESSAGES_SQL,
    "correct_late_scores": tables_sql.SCORE_CORRECTIONS_SQL,
    "expire_idle_accounts": tables_sql.STATE_AFTER_EXPIRY_SQL,
    "refresh_account_registry": tables_sql.REFRESHED_REGISTRY_SQL,
    "merge_feedback_labels": tables_sql.LABELLED_PAYMENTS_SQL,
    "end_to_end_validation": monitoring_sql.DEPLOYMENT_CHECKS,
    "detect_scorer_outage": monitoring_sql.OUTAGE_TOTALS,
    "daily_stage_counts": monitoring_sql.DAILY_STAGE_COUNTS,
    "consumer_lag": monitoring_sql.CONSUMER_LAG,
    "consumer_lag_history": monitoring_sql.CONSUMER_LAG_HISTORY,
    "partition_health": monitoring_sql.PARTITION_HEALTH,
    "late_arrivals": monitoring_sql.LATE_ARRIVALS,
    "account_profiles": behaviour_sql.ACCOUNT_PROFILES,
    "distance_from_home": behaviour_sql.DISTANCE_FROM_HOME,
    "unseen_country": behaviour_sql.UNSEEN_COUNTRIES,
    "account_takeover": behaviour_sql.ACCOUNT_TAKEOVERS,
    "personal_amount_outliers": behaviour_sql.PERSONAL_AMOUNT_OUTLIERS,
    "velocity_bursts": behaviour_sql.VELOCITY_BURSTS,
    "card_testing_cashouts": behaviour_sql.CARD_TESTING_CASHOUTS,
    "travel_corridors": behaviour_sql.TRAVEL_CORRIDORS,
    "detection_report": evaluation_sql.DETECTION_REPORT,
    "missed_frauds": evaluation_sql.MISSED_FRAUDS,
    "time_to_detect": evaluation_sql.TIME_TO_DETECT,
    "threshold_sweep": evaluation_sql.THRESHOLD_SWEEP,
    "rule_ablation": evaluation_sql.RULE_ABLATION,
    "rule_change_whatif": evaluation_sql.CHANGED_VERDICTS,
    "confirmed_alert_precision": evaluation_sql.CONFIRMED_ALERT_PRECISION,
    "alert_cases": investigation_sql.ALERT_CASES,
    "common_point_of_purchase": investigation_sql.COMMON_POINTS_OF_PURCHASE,
    "shared_identifiers": investigation_sql.SHARED_IDENTIFIERS,
    "account_rings": investigation_sql.ACCOUNT_RINGS,
    "hops_to_confirmed_fraud": investigation_sql.HOPS_TO_CONFIRMED_FRAUD,
    "propagate_device_risk": investigation_sql.PROPAGATED_DEVICE_RISK,
    "score_stream_job": streams_sql.MESSAGE_SCORES_WITHOUT_CLOCK,
    "score_stream_restart": streams_sql.UNINTERRUPTED_RUN_SCORES,
    "score_stream_warm_start": streams_sql.WARM_START_SCORES,
    "backfill_then_go_live": streams_sql.SCORES_ACROSS_CUTOVER,
    "backfill_again_after_going_live": streams_sql.SCORES_ACROSS_CUTOVER,
    "compact_live_score_table": streams_sql.SCORES_ACROSS_CUTOVER,
    "commit_scorer_offsets": streams_sql.DAILY_SCORER_POSITIONS,
    "scoring_job_counters": streams_sql.JOB_COUNTERS,
    "live_score_sql_stream": streams_sql.LIVE_REPORTS,
    "live_country_ranking_stream": streams_sql.COUNTRY_RANKING,
    "trace_outbox": streams_sql.OUTBOX_OUTCOMES,
    "score_outbox_queue": streams_sql.SCORES_IN_SENDING_ORDER,
    "reconcile_feeds": streams_sql.EXACTLY_ONCE_FEED_COUNTS,
    "score_stream_idle_expiry": streams_sql.IDLE_EXPIRY_SCORES,
    "dedupe_alerts_stream": streams_sql.FIRST_ALERTS,
    "country_dashboard_stream": streams_sql.COUNTRY_DASHBOARD,
    "card_block_list_stream": streams_sql.CARD_BLOCK_LIST,
    "ingest_summary_stream": streams_sql.INGEST_SUMMARY,
    "throughput_stream": streams_sql.THROUGHPUT,
    "merchant_probing_stream": streams_sql.PROBED_MERCHANTS,
    "feedback_join_stream": streams_sql.PAYMENTS_WITH_FEEDBACK,
}

# Columns that depend on wall-clock time or on where a run stops; other tests cover them.
NONDETERMINISTIC_COLUMNS = {
    "versioned_alerts": ["detection_timestamp"],
    "score_stream_job": ["detection_ts"],
    "score_stream_restart": ["run_no"],
}


@pytest.fixture(scope="module", params=["sample", "unruly", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since they mostly wait on Spark."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    if request.param == "unruly":
        for key, value in SMALL_BATCH_SETTINGS.items():
            session.conf.set(key, value)

    def compare_plan(name):
        result_df = all_plans()[name](session, data_dir).drop(
            *NONDETERMINISTIC_COLUMNS.get(name, [])
        )
        assert_matches_sql(result_df, data_dir, STATEMENTS[name])

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            params["name"]: pool.submit(compare_plan, params["name"])
            for params in selected
            if params["comparisons"] == request.param
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
