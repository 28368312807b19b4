"""DuckDB reference queries for :mod:`riskloom.plans.evaluation`."""

from riskloom.plans.inputs_sql import (
    ARRIVAL_DAY,
    RULE_NAMES,
    VERDICTS,
    WITH_SCORED,
    episodes,
    round_half_up_sql,
)

_ALERTED = """alerted AS (
    SELECT *, fraud_detected OR coalesce(transaction_id <> '', false)
              AND bool_or(fraud_detected) OVER (PARTITION BY transaction_id) AS is_alerted
    FROM scored)"""

DETECTION_REPORT = f"""{WITH_SCORED}, {_ALERTED}
SELECT coalesce(fraud_pattern, '') AS fraud_pattern, count(*) AS txns,
       count(*) FILTER (is_alerted) AS alerted, count(*) FILTER (NOT is_alerted) AS missed,
       avg(is_alerted::INT) AS alert_rate
FROM alerted GROUP BY 1"""

MISSED_FRAUDS = f"""{WITH_SCORED}, {_ALERTED}
SELECT seq, transaction_id, account_id, amount, fraud_pattern, risk_score, fired_rules
FROM alerted WHERE is_fraud AND NOT is_alerted"""

TIME_TO_DETECT = f"""{WITH_SCORED}, {episodes("is_fraud")}
SELECT min(seq) FILTER (opens) AS first_seq, account_id, count(*) AS txns,
       bool_or(fraud_detected) AS detected, count(*) FILTER (NOT noticed) AS txns_before_alert,
       coalesce(sum(amount) FILTER (NOT noticed), 0) AS amount_before_alert,
       min(timestamp_ms) FILTER (noticed) - min(timestamp_ms) AS ms_to_alert
FROM (SELECT *, bool_or(fraud_detected)
                OVER (PARTITION BY account_id, episode ORDER BY timestamp_ms, seq) AS noticed
      FROM episodes)
GROUP BY account_id, episode"""

THRESHOLD_SWEEP = f"""{WITH_SCORED},
labelled AS (SELECT risk_score, is_fraud FROM scored WHERE is_fraud IS NOT NULL)
SELECT round(threshold * 1000)::INT AS threshold_milli,
       count(*) FILTER (is_fraud) AS true_pos, count(*) FILTER (NOT is_fraud) AS false_pos,
       (SELECT count(*) FROM labelled WHERE is_fraud) - true_pos AS false_neg,
       (SELECT count(*) FROM labelled WHERE NOT is_fraud) - false_pos AS true_neg,
       true_pos / count(*) AS precision_rate,
       true_pos / (SELECT nullif(count(*), 0) FROM labelled WHERE is_fraud) AS recall_rate
FROM (SELECT DISTINCT risk_score AS threshold FROM labelled)
JOIN labelled ON risk_score >= threshold GROUP BY threshold"""

RULE_ABLATION = f"""{WITH_SCORED},
hits AS (
    SELECT *, fraud_detected AND list_reduce(
               points[:number - 1] || points[number + 1:], lambda s, p: s + coalesce(p, 0), 0e0) < 0.5
           AS lost
    FROM (SELECT *, unnest(range(1, 8)) AS number FROM scored) WHERE fires[number])
SELECT rule_name, count(seq) AS fired, count(*) FILTER (is_fraud) AS fired_on_fraud,
       count(*) FILTER (len(fired_rules) = 1) AS fired_alone, count(*) FILTER (lost) AS alerts_lost,
       count(*) FILTER (lost AND is_fraud) AS fraud_alerts_lost
FROM (SELECT unnest({RULE_NAMES}) AS rule_name, unnest(range(1, 8)) AS number)
LEFT JOIN hits USING (number) GROUP BY rule_name"""

CHANGED_VERDICTS = f"""{WITH_SCORED},
rescored AS (
    SELECT *, coalesce(points[1], 0) + coalesce(points[2], 0)
        + CASE WHEN prior_count > 0 AND row_number() OVER (
                   PARTITION BY account_id, country ORDER BY timestamp_ms, seq) = 1
               THEN 0.25e0 ELSE 0 END
        + coalesce(points[4], 0) + coalesce(points[5], 0) + coalesce(points[6], 0)
        + CASE WHEN len(list_filter(
                   buffer, lambda e: e.ts >= timestamp_ms - 600000 AND e.amount < 2)) >= 5
               THEN 0.5e0 ELSE 0 END AS candidate
    FROM scored)
SELECT seq, account_id, is_fraud, risk_score AS current_score,
       {round_half_up_sql("candidate", 3)} AS candidate_score,
       CASE WHEN fraud_detected THEN 'lost' ELSE 'gained' END AS change_kind
FROM rescored WHERE fraud_detected <> (candidate >= 0.5)"""

CONFIRMED_ALERT_PRECISION = f"""{WITH_SCORED}, {VERDICTS}
SELECT {ARRIVAL_DAY} AS arrival_day, count(*) FILTER (fraud_detected) AS alerts,
       count(verdict) FILTER (fraud_detected) AS decided,
       count(*) FILTER (fraud_detected AND verdict) AS confirmed,
       confirmed / nullif(decided, 0) AS precision_rate,
       count(*) FILTER (verdict AND NOT fraud_detected) AS missed,
       coalesce(sum(amount) FILTER (verdict AND NOT fraud_detected), 0) AS missed_amount
FROM scored LEFT JOIN verdicts USING (transaction_id) GROUP BY 1"""
