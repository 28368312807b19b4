"""DuckDB reference queries for :mod:`riskloom.plans.tables`."""

from riskloom.plans.behaviour_sql import ACCOUNT_PROFILES
from riskloom.plans.inputs_sql import (
    ACCEPTED,
    ARRIVAL_DAY,
    PAYMENT_FIELDS,
    RULES,
    SCORABLE,
    SCORE_FIELDS,
    VERDICTS,
    WITH_SCORED,
    history_by_event_time,
)
from riskloom.plans.scoring_sql import (
    ACCOUNT_STATE,
    ARRIVAL_ORDER_SCORES,
    EVENT_TIME_SCORES,
)

ARCHIVE_AND_TOPIC = f"""{SCORABLE}, {ACCEPTED},
combined AS (
    SELECT 'archive' AS origin, seq, {PAYMENT_FIELDS} FROM scorable
    UNION ALL SELECT 'topic', seq, {PAYMENT_FIELDS} FROM accepted)"""

REBUILT_SCORES = f"""
WITH {ARCHIVE_AND_TOPIC}, {history_by_event_time("combined", "origin, seq")}, {RULES}
SELECT origin, seq, coalesce(transaction_id, '') AS transaction_id, account_id, {SCORE_FIELDS}
FROM scored"""

CURRENT_SCORES_SQL = f"""{WITH_SCORED}
SELECT transaction_id, seq, min(seq) OVER payment AS first_seq, account_id, amount, risk_score,
       fraud_detected
FROM scored WHERE transaction_id <> ''
WINDOW payment AS (PARTITION BY transaction_id) QUALIFY seq = max(seq) OVER payment"""

WEEKLY_SNAPSHOTS_SQL = f"""{WITH_SCORED},
weekly AS (SELECT *, CAST(date_trunc('week', {ARRIVAL_DAY}) AS DATE) AS monday FROM scored)
SELECT snapshot_no, week_start, country, count(*) AS total,
       count(*) FILTER (fraud_detected) AS fraud_count
FROM (SELECT monday AS week_start, (row_number() OVER (ORDER BY monday))::INT AS snapshot_no
      FROM weekly GROUP BY monday)
JOIN weekly ON monday <= week_start GROUP BY ALL"""

SCORE_CORRECTIONS_SQL = f"""
SELECT seq, live.account_id, live.risk_score AS live_score, corrected.risk_score AS corrected_score,
       CASE WHEN live.fraud_detected = corrected.fraud_detected THEN 'rescored'
            WHEN live.fraud_detected THEN 'cleared' ELSE 'raised' END AS change_kind
FROM ({ARRIVAL_ORDER_SCORES}) live JOIN ({EVENT_TIME_SCORES}) corrected USING (seq)
WHERE live.risk_score <> corrected.risk_score OR live.fraud_detected <> corrected.fraud_detected"""

STATE_AFTER_EXPIRY_SQL = f"""WITH {SCORABLE},
state AS MATERIALIZED (
    SELECT *, max(last_arrival_ms) OVER () - last_arrival_ms >= 86400000 AS is_idle
    FROM ({ACCOUNT_STATE})
    JOIN (SELECT account_id, arg_max(arrival_ms, seq) AS last_arrival_ms FROM scorable GROUP BY 1)
    USING (account_id))
SELECT * EXCLUDE (is_idle) FROM state WHERE NOT is_idle
UNION ALL BY NAME
SELECT account_id, txn_count_lifetime, total_amount_lifetime, last_arrival_ms,
       [] AS recent_ts, [] AS recent_amounts
FROM state WHERE is_idle"""

REFRESHED_REGISTRY_SQL = f"""WITH profiles AS ({ACCOUNT_PROFILES})
SELECT p.account_id, coalesce(p.card_id, a.card_id) AS card_id, p.home_country, p.home_city,
       p.home_lat, p.home_lon, p.avg_txn_amount, coalesce(p.device_id, a.device_id) AS device_id,
       CASE WHEN a.account_id IS NULL THEN false ELSE is_high_risk END AS is_high_risk,
       CASE WHEN a.account_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM profiles p LEFT JOIN accounts a ON a.account_id = p.account_id
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM accounts ANTI JOIN profiles USING (account_id)"""

LABELLED_PAYMENTS_SQL = f"""WITH {VERDICTS},
reported AS (
    SELECT transaction_id, count(DISTINCT feedback_id) AS n, count(DISTINCT confirmed_fraud) AS views
    FROM model_feedback WHERE transaction_id <> '' GROUP BY transaction_id)
SELECT seq, transaction_id, coalesce(n, 0) AS reports, feedback_id, verdict AS confirmed_fraud,
       channel, coalesce(views = 2, false) AS disputed
FROM transactions LEFT JOIN reported USING (transaction_id)
LEFT JOIN verdicts USING (transaction_id)"""

COMMITTED_SNAPSHOTS_SQL = """
WITH readings AS (
    SELECT 'current' AS reading, max(committed_ms) AS instant FROM score_commits
    UNION ALL
    SELECT 'as_of', min(committed_ms) + (max(committed_ms)::HUGEINT - min(committed_ms)) // 2
    FROM score_commits)
SELECT reading, row_id, commit_id, committed_ms, stored_scores.* EXCLUDE (row_id, file_id)
FROM stored_scores JOIN score_commits USING (file_id) JOIN readings ON committed_ms <= instant
QUALIFY row_number() OVER (PARTITION BY reading, row_id ORDER BY committed_ms, commit_id) = 1"""

RECOVERED_MESSAGES_SQL = """
WITH copies AS (
    SELECT *, (SELECT min(committed_ms) FROM score_commits c WHERE c.file_id = s.file_id) AS committed_ms
    FROM stored_scores s),
kept AS (
    SELECT * FROM copies WHERE committed_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY committed_ms, row_id) = 1)
SELECT seq, CASE committed_copies WHEN 0 THEN 'uncommitted' WHEN 1 THEN 'clean' ELSE 'repeated' END AS status,
       stored_copies, committed_copies, row_id AS kept_row_id, transaction_id, fraud_detected, detection_ts
FROM (SELECT seq, count(*) AS stored_copies, count(committed_ms) AS committed_copies FROM copies GROUP BY seq)
LEFT JOIN kept USING (seq)"""
