"""DuckDB reference queries for the final results of :mod:`riskloom.plans.streams`."""

from riskloom.plans.inputs_sql import (
    ACCEPTED,
    ARRIVAL_DAY,
    IS_SCORABLE,
    PAYMENT_FIELDS,
    RULES,
    SCORABLE,
    SCORE_FIELDS,
    SCORE_TABLE_FIELDS,
    WITH_SCORED_LIVE,
    WITH_SCORED_MESSAGES,
    history_by_arrival,
    round_half_up_sql,
)
from riskloom.plans.tables_sql import ARCHIVE_AND_TOPIC

MESSAGE_SCORES_WITHOUT_CLOCK = f"""{WITH_SCORED_MESSAGES}
SELECT * EXCLUDE (detection_ts) FROM (SELECT seq, {SCORE_TABLE_FIELDS} FROM scored)"""

UNINTERRUPTED_RUN_SCORES = (
    f"{WITH_SCORED_MESSAGES} SELECT seq, account_id, {SCORE_FIELDS} FROM scored"
)

WARM_START_SCORES = f"""
WITH RECURSIVE {ARCHIVE_AND_TOPIC}, {history_by_arrival("combined", "origin, seq")}, {RULES}
SELECT seq, account_id, {SCORE_FIELDS} FROM scored WHERE origin = 'topic'"""

SCORES_ACROSS_CUTOVER = f"""
WITH RECURSIVE {ARCHIVE_AND_TOPIC},
staged AS (
    SELECT *, origin = 'topic' AND 2 * seq::HUGEINT > (SELECT min(seq)::HUGEINT + max(seq) FROM raw_messages)
        AS is_live
    FROM combined),
{history_by_arrival("staged", "is_live, CASE WHEN NOT is_live THEN timestamp_ms END, origin, seq")}, {RULES}
SELECT origin, seq, coalesce(transaction_id, '') AS transaction_id, account_id, {SCORE_FIELDS}
FROM scored"""

DAILY_SCORER_POSITIONS = f"""WITH {ACCEPTED},
days AS (
    SELECT {ARRIVAL_DAY} AS arrival_day, max(max(seq)) OVER (ORDER BY arrival_day) AS last_seq
    FROM raw_messages GROUP BY arrival_day)
SELECT arrival_day, partition_id,
       coalesce(max(msg_offset + 1) FILTER (seq <= last_seq), min(msg_offset)) AS committed_offset,
       count(*) FILTER (seq <= last_seq AND ok) AS scored,
       count(*) FILTER (seq <= last_seq AND NOT ok) AS quarantined,
       max(msg_offset) + 1 - committed_offset AS lag_messages
FROM days, decoded GROUP BY arrival_day, partition_id"""

JOB_COUNTERS = f"""{WITH_SCORED_MESSAGES},
additions AS (
    SELECT seq, unnest(['total', 'accepted', 'rejected', 'fraud', 'normal', 'payload_bytes']) AS counter,
           unnest([1, ok::INT, 1 - ok::INT, labelled, 1 - labelled, strlen(payload)]) AS n
    FROM (SELECT *, (ok AND is_fraud IS TRUE)::INT AS labelled FROM decoded)
    UNION ALL SELECT seq, 'alerts', 1 FROM scored WHERE fraud_detected
    UNION ALL SELECT seq, 'pattern:' || coalesce(fraud_pattern, ''), 1 FROM accepted WHERE is_fraud
    UNION ALL
    SELECT NULL, unnest(['total', 'accepted', 'rejected', 'fraud', 'normal', 'payload_bytes', 'alerts']), 0)
SELECT report, counter, sum(n)::BIGINT AS n
FROM additions, (VALUES ('stopped'), ('final')) reports(report)
WHERE report = 'final' OR seq IS NULL
   OR 2 * seq::HUGEINT <= (SELECT min(seq)::HUGEINT + max(seq) FROM raw_messages)
GROUP BY ALL"""

LIVE_REPORTS = f"""{WITH_SCORED_MESSAGES}
SELECT 'alerts' AS statement, seq::VARCHAR AS subject, 1::BIGINT AS total, 1::BIGINT AS fraud_count,
       risk_score AS risk
FROM scored WHERE fraud_detected
UNION ALL
SELECT 'by_country', country, count(*), count(*) FILTER (fraud_detected), {round_half_up_sql("avg(risk_score)", 3)}
FROM scored GROUP BY country
UNION ALL
SELECT 'by_account', account_id, count(*), count(*) FILTER (fraud_detected), max(risk_score)
FROM scored GROUP BY account_id HAVING bool_or(fraud_detected)"""

COUNTRY_RANKING = f"""{WITH_SCORED_MESSAGES}
SELECT *, rank() OVER (ORDER BY alerted_accounts DESC) AS place
FROM (SELECT country, count(DISTINCT account_id) AS accounts,
             count(DISTINCT account_id) FILTER (fraud_detected) AS alerted_accounts,
             count(*) FILTER (fraud_detected) AS alerts
      FROM scored GROUP BY country)"""

OUTBOX_OUTCOMES = f"""
WITH fates AS (
    SELECT CASE WHEN strlen(to_json(flat)::VARCHAR) > 1000000 THEN 'dead_letter'
                WHEN {IS_SCORABLE} THEN 'scored' ELSE 'quarantined' END AS fate
    FROM (SELECT * EXCLUDE (location), location.* FROM outbox) flat)
SELECT stage, count(fate) AS n
FROM (SELECT unnest(['scored', 'quarantined', 'dead_letter']) AS stage) LEFT JOIN fates ON fate = stage
GROUP BY stage"""

SCORES_IN_SENDING_ORDER = f"""
WITH RECURSIVE sent AS (
    SELECT * FROM (SELECT * EXCLUDE (location), location.* FROM outbox_queue)
    WHERE {IS_SCORABLE} AND coalesce(failed_attempts, 0) <= 3
      AND strlen(to_json(struct_pack({PAYMENT_FIELDS}))::VARCHAR) <= 1000000),
{history_by_arrival("sent")}, {RULES}
SELECT seq, account_id, {SCORE_FIELDS} FROM scored"""

EXACTLY_ONCE_FEED_COUNTS = f"""{WITH_SCORED_MESSAGES}
SELECT feed, n AS expected, n AS delivered, 0::BIGINT AS missing, 0::BIGINT AS repeated,
       0::BIGINT AS unexpected
FROM (SELECT 'enriched-transactions' AS feed, count(*) AS n FROM scored
      UNION ALL SELECT 'fraud-alerts', count(*) FROM scored WHERE fraud_detected)"""

_IDLE_FOR_A_DAY = "coalesce(arrival_ms - lag(arrival_ms) OVER w >= 86400000, false)"

IDLE_EXPIRY_SCORES = f"""
WITH RECURSIVE {SCORABLE}, {history_by_arrival("scorable", expired=_IDLE_FOR_A_DAY)}, {RULES}
SELECT seq, account_id, after_expiry, recent_count, {SCORE_FIELDS} FROM scored"""

FIRST_ALERTS = f"""{WITH_SCORED_LIVE}
SELECT seq, coalesce(transaction_id, '') AS transaction_id, account_id, amount, risk_score
FROM scored WHERE fraud_detected
QUALIFY seq = min(seq) OVER (PARTITION BY scored.transaction_id)
     OR coalesce(scored.transaction_id, '') = ''"""

COUNTRY_DASHBOARD = f"""{WITH_SCORED_LIVE}
SELECT floor(timestamp_ms / 3600000)::BIGINT * 3600000 AS hour_start_ms, country, count(*) AS total,
       count(*) FILTER (fraud_detected) AS fraud_count,
       coalesce(sum(amount) FILTER (fraud_detected), 0) AS flagged_amount,
       avg(risk_score) AS avg_risk
FROM scored GROUP BY ALL"""

CARD_BLOCK_LIST = f"""{WITH_SCORED_LIVE},
blocks AS (
    SELECT card_id, seq AS blocked_seq, arrival_ms AS blocked_ms, account_id FROM scored
    WHERE fraud_detected AND card_id <> '' QUALIFY seq = min(seq) OVER (PARTITION BY card_id))
SELECT blocks.*, count(seq) AS later_txns, coalesce(sum(amount), 0) AS later_amount
FROM blocks LEFT JOIN scored ON scored.card_id = blocks.card_id AND seq > blocked_seq GROUP BY ALL"""

INGEST_SUMMARY = f"""WITH {ACCEPTED}
SELECT count(*) AS total, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
       count(*) FILTER (ok AND is_fraud) AS fraud, total - fraud AS normal,
       100 * fraud / greatest(total, 1) AS fraud_percent,
       coalesce(sum(strlen(payload)), 0) / 1048576 AS payload_mib
FROM decoded"""

THROUGHPUT = """
SELECT topic, floor(arrival_ms / 60000)::BIGINT * 60000 AS window_start_ms, count(*) AS messages,
       count(*) / 60 AS msgs_per_s, coalesce(sum(strlen(payload)), 0) / 60 AS bytes_per_s
FROM (SELECT 'raw-transactions' AS topic, arrival_ms, payload FROM raw_messages
      UNION ALL SELECT 'dead-letter', arrival_ms, payload FROM dead_letters)
GROUP BY ALL"""

PROBED_MERCHANTS = f"""WITH {SCORABLE}
SELECT merchant_id, (floor(timestamp_ms / 300000)::BIGINT - back) * 300000 AS window_start_ms,
       count(*) AS probes, count(DISTINCT account_id) AS account_count
FROM (SELECT *, unnest([0, 1]) AS back FROM scorable)
WHERE merchant_id IS NOT NULL AND amount < 2 GROUP BY ALL HAVING probes >= 5"""

PAYMENTS_WITH_FEEDBACK = """
SELECT DISTINCT seq, feedback_id, transaction_id, account_id, confirmed_fraud, channel,
       epoch_us(reported_at) // 1000 - arrival_ms AS delay_ms
FROM transactions JOIN model_feedback USING (transaction_id)
WHERE transaction_id <> '' AND delay_ms BETWEEN 0 AND 2592000000"""
