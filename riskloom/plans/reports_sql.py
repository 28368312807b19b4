"""DuckDB reference queries for the exact (non-approximate) reports in :mod:`riskloom.plans.reports`."""

from riskloom.plans.inputs_sql import ARRIVAL_DAY, WITH_SCORED, round_half_up_sql

RECENT_ALERTS = f"""{WITH_SCORED}
SELECT seq, (row_number() OVER (ORDER BY arrival_ms DESC, seq DESC))::INT AS recency,
       coalesce(transaction_id, '') AS transaction_id, account_id, amount, country, risk_score,
       fraud_reasons, arrival_ms AS detection_ts
FROM scored WHERE fraud_detected QUALIFY recency <= 20"""

FRAUD_BY_COUNTRY = f"""{WITH_SCORED}
SELECT *, (row_number() OVER (ORDER BY fraud_count DESC, country))::INT AS list_position
FROM (SELECT country, count(*) AS total, count(*) FILTER (fraud_detected) AS fraud_count,
             {round_half_up_sql("avg(risk_score)", 3)} AS avg_risk
      FROM scored GROUP BY country)"""

ACCOUNT_RISK_PROFILE = f"""{WITH_SCORED}
SELECT account_id, count(*) AS total_txns, count(*) FILTER (fraud_detected) AS fraud_txns,
       max(risk_score) AS peak_risk
FROM scored GROUP BY account_id HAVING fraud_txns > 0"""

PATTERN_COUNTS = (
    "SELECT fraud_pattern, count(*) AS n FROM transactions WHERE is_fraud GROUP BY 1"
)

DAILY_RISK_ROLLUP = f"""{WITH_SCORED}
SELECT (3 - grouping(event_day) - grouping(country) - grouping(category))::INT AS detail_level,
       event_day, country, category AS merchant_category, count(*) AS total,
       count(*) FILTER (fraud_detected) AS fraud_count,
       count(DISTINCT account_id) FILTER (fraud_detected) AS alerted_accounts,
       coalesce(sum(amount) FILTER (fraud_detected), 0) AS flagged_amount,
       avg(risk_score) AS avg_risk
FROM (SELECT *, CAST(epoch_ms(timestamp_ms) AS DATE) AS event_day,
             coalesce(merchant_category, '') AS category
      FROM scored)
GROUP BY ROLLUP (event_day, country, category) HAVING total > 0"""

MERCHANT_RISK_RANKING = f"""{WITH_SCORED}
SELECT *, fraud_count / total AS alert_rate,
       (row_number() OVER (
           PARTITION BY merchant_category ORDER BY fraud_count DESC, total, merchant_id))::INT
           AS risk_rank
FROM (SELECT merchant_id, m.merchant_name, m.merchant_category, count(*) AS total,
             count(*) FILTER (fraud_detected) AS fraud_count
      FROM scored JOIN merchants m USING (merchant_id) GROUP BY ALL)
WHERE fraud_count > 0 QUALIFY risk_rank <= 10"""

SCORE_DRIFT = f"""{WITH_SCORED},
days AS (
    SELECT {ARRIVAL_DAY} AS arrival_day, count(*) AS total,
           [count(*) FILTER (risk_score = 0), count(*) FILTER (risk_score > 0 AND risk_score < 0.25),
            count(*) FILTER (risk_score >= 0.25 AND risk_score < 0.5),
            count(*) FILTER (risk_score >= 0.5 AND risk_score < 1),
            count(*) FILTER (risk_score >= 1)] AS band_counts
    FROM scored GROUP BY 1),
shares AS (
    SELECT *, (n + 0.5e0) / (total + 2.5e0) AS d,
           (sum(n) OVER band + 0.5e0) / (sum(total) OVER band + 2.5e0) AS a
    FROM (SELECT *, unnest(band_counts) AS n, unnest(range(5)) AS number FROM days)
    WINDOW band AS (PARTITION BY number))
SELECT arrival_day, total, band_counts, sum((d - a) * ln(d / a)) AS drift FROM shares GROUP BY ALL"""
