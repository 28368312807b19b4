"""DuckDB reference queries for the plans in :mod:`riskloom.plans.investigation` with exact results."""

from riskloom.plans.inputs_sql import SCORABLE, VERDICTS, WITH_SCORED, episodes

_IDENTIFIER_USES = """uses AS (
    SELECT * FROM transactions UNPIVOT (field_value FOR field_name IN (device_id, card_id, ip_address))
    WHERE account_id IS NOT NULL AND field_value <> '')"""

_LINKS = f"""{_IDENTIFIER_USES},
held AS (SELECT DISTINCT account_id, field_name, field_value FROM uses WHERE field_name <> 'ip_address'),
links AS MATERIALIZED (
    SELECT DISTINCT a.account_id, b.account_id AS other
    FROM held a JOIN held b USING (field_name, field_value) WHERE a.account_id <> b.account_id)"""

_FRAUD_SOURCES = f"""{VERDICTS},
sources AS (
    SELECT DISTINCT account_id FROM transactions JOIN verdicts USING (transaction_id)
    WHERE verdict AND account_id IS NOT NULL)"""

ALERT_CASES = f"""{WITH_SCORED}, {episodes("fraud_detected")}
SELECT min(seq) FILTER (opens) AS first_seq, account_id, min(timestamp_ms) AS opened_ms,
       max(timestamp_ms) AS last_alert_ms, count(*) AS alerts, sum(amount) AS flagged_amount,
       max(risk_score) AS peak_risk,
       list_sort(list_distinct(flatten(list(fired_rules)))) AS rule_names
FROM episodes GROUP BY account_id, episode"""

COMMON_POINTS_OF_PURCHASE = f"""WITH {SCORABLE}, {VERDICTS},
visits AS (
    SELECT *, min(timestamp_ms) FILTER (verdict) OVER (PARTITION BY account_id) AS onset
    FROM scorable LEFT JOIN verdicts USING (transaction_id))
SELECT merchant_id,
       count(DISTINCT account_id) FILTER (timestamp_ms >= onset - 604800000 AND timestamp_ms < onset)
           AS exposed_victims,
       count(DISTINCT account_id) AS account_count, exposed_victims / account_count AS victim_share
FROM visits WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING exposed_victims >= 2"""

SHARED_IDENTIFIERS = f"""WITH {_IDENTIFIER_USES}
SELECT field_name, field_value, count(DISTINCT account_id) AS account_count, count(*) AS txns,
       count(DISTINCT account_id) FILTER (is_fraud) AS fraud_accounts,
       min(arrival_ms) AS first_seen_ms, max(arrival_ms) AS last_seen_ms
FROM uses GROUP BY field_name, field_value HAVING account_count >= 2"""

ACCOUNT_RINGS = f"""WITH RECURSIVE {_LINKS},
reach AS (
    SELECT account_id AS origin, account_id FROM links
    UNION SELECT origin, other FROM reach JOIN links USING (account_id)),
members AS (
    SELECT account_id, min(origin) AS ring_id,
           account_id IN (SELECT account_id FROM transactions WHERE is_fraud) AS has_fraud
    FROM reach GROUP BY account_id)
SELECT account_id, ring_id, count(*) OVER ring AS ring_size,
       count(*) FILTER (has_fraud) OVER ring AS fraud_accounts
FROM members WINDOW ring AS (PARTITION BY ring_id)"""

HOPS_TO_CONFIRMED_FRAUD = f"""WITH RECURSIVE {_LINKS}, {_FRAUD_SOURCES},
reached (account_id, hops, nearest_source) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM sources
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source) FROM reached JOIN links USING (account_id)
    WHERE other NOT IN (SELECT account_id FROM recurring.reached) GROUP BY other)
SELECT * FROM reached"""

PROPAGATED_DEVICE_RISK = f"""WITH RECURSIVE {_FRAUD_SOURCES},
base AS MATERIALIZED (
    SELECT account_id, (account_id IN (SELECT account_id FROM sources))::DOUBLE AS base_risk
    FROM transactions WHERE account_id IS NOT NULL GROUP BY account_id),
held AS MATERIALIZED (SELECT DISTINCT account_id, device_id FROM transactions WHERE device_id <> ''),
spread AS (
    SELECT 0 AS step, account_id, base_risk, base_risk AS risk FROM base
    UNION ALL
    SELECT step + 1, account_id, base_risk,
           coalesce(0.15e0 * base_risk + 0.85e0 * avg(mean) FILTER (device_id IS NOT NULL), base_risk)
    FROM (SELECT *, avg(risk) OVER (PARTITION BY device_id) AS mean
          FROM spread LEFT JOIN held USING (account_id) WHERE step < 10)
    GROUP BY step, account_id, base_risk)
SELECT account_id, base_risk, risk FROM spread WHERE step = 10"""
