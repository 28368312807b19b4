"""DuckDB reference queries for :mod:`riskloom.plans.scoring`."""

from riskloom.plans.inputs_sql import (
    ALERT_FIELDS,
    PAYMENT_FIELDS,
    RULE_NAMES,
    SCORE_FIELDS,
    SCORE_TABLE_FIELDS,
    WITH_SCORED,
    WITH_SCORED_LIVE,
)

EVENT_TIME_SCORES = f"""{WITH_SCORED}
SELECT seq, transaction_id, account_id, {SCORE_FIELDS} FROM scored"""

ARRIVAL_ORDER_SCORES = f"""{WITH_SCORED_LIVE}
SELECT seq, transaction_id, account_id, recent_count, {SCORE_FIELDS} FROM scored"""

LIFETIME_SPEND = f"""{WITH_SCORED}
SELECT seq, account_id, prior_count, prior_avg, fires[2] AS spend_deviation FROM scored"""

TRAVEL = f"""{WITH_SCORED}
SELECT seq, account_id, prev_country, gap_ms, distance_km, speed_kmh FROM scored"""

RECENT_ACTIVITY = (
    f"{WITH_SCORED} SELECT seq, account_id, recent_count, micro_count FROM scored"
)

RULE_HITS = f"""{WITH_SCORED}
SELECT * FROM (SELECT seq, unnest({RULE_NAMES}) AS rule_name, unnest(points) AS points FROM scored)
WHERE points IS NOT NULL"""

REASONS = f"{WITH_SCORED} SELECT seq, fraud_reasons FROM scored"

ACCOUNT_STATE = f"""{WITH_SCORED_LIVE}
SELECT totals.*, list_transform(buffer, lambda e: e.ts) AS recent_ts,
       list_transform(buffer, lambda e: e.amount) AS recent_amounts
FROM (SELECT account_id, count(*) AS txn_count_lifetime, sum(amount) AS total_amount_lifetime,
             arg_max(country, seq) AS last_country, arg_max(latitude, seq) AS last_lat,
             arg_max(longitude, seq) AS last_lon, arg_max(timestamp_ms, seq) AS last_timestamp
      FROM scorable GROUP BY account_id) totals
JOIN buffers ON buffers.account_id = totals.account_id AND prior_count = txn_count_lifetime"""

ENRICHED_FEED = f"{WITH_SCORED} SELECT {SCORE_TABLE_FIELDS} FROM scored"

ALERT_FEED = f"{WITH_SCORED} SELECT {ALERT_FIELDS} FROM scored WHERE fraud_detected"

VERSIONED_ALERTS_WITHOUT_CLOCK = f"""{WITH_SCORED}
SELECT seq, {PAYMENT_FIELDS}, risk_score, fraud_detected, fraud_reasons, '1.0.0' AS detection_version
FROM scored WHERE fraud_detected"""

OLDEST_ALERT = f"""
SELECT transaction_id, detection_ts, risk_score, '?' AS pattern, count(*) OVER () AS alerts_total
FROM ({ALERT_FEED}) ORDER BY detection_ts, transaction_id, risk_score LIMIT 1"""
