"""DuckDB reference queries for :mod:`riskloom.plans.behaviour`."""

from riskloom.plans.inputs_sql import (
    BY_EVENT_TIME,
    PRECEDING_ROWS_FRAME,
    SCORABLE,
    WITH_SCORED,
    distance_km,
)

_MOST_FREQUENT = (
    "row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, min(seq)) = 1"
)

ACCOUNT_PROFILES = f"""WITH {SCORABLE}
SELECT * FROM (
    SELECT account_id, count(*) AS txns, avg(amount) AS avg_txn_amount FROM scorable GROUP BY 1)
JOIN (SELECT account_id, country AS home_country, city AS home_city,
             arg_min(latitude, seq) AS home_lat, arg_min(longitude, seq) AS home_lon
      FROM scorable GROUP BY 1, 2, 3 QUALIFY {_MOST_FREQUENT}) USING (account_id)
LEFT JOIN (SELECT account_id, card_id FROM scorable WHERE card_id <> ''
           GROUP BY 1, 2 QUALIFY {_MOST_FREQUENT}) USING (account_id)
LEFT JOIN (SELECT account_id, device_id FROM scorable WHERE device_id <> ''
           GROUP BY 1, 2 QUALIFY {_MOST_FREQUENT}) USING (account_id)"""

DISTANCE_FROM_HOME = f"""WITH {SCORABLE}
SELECT seq, p.account_id, a.account_id IS NOT NULL AS registered, is_high_risk,
       country <> home_country AS abroad, p.device_id <> a.device_id AS other_device,
       {distance_km("home_lat", "home_lon")} AS km_from_home,
       CASE WHEN isfinite(avg_txn_amount) AND avg_txn_amount > 0 THEN amount / avg_txn_amount END
           AS spend_ratio
FROM scorable p LEFT JOIN accounts a ON a.account_id = p.account_id"""

UNSEEN_COUNTRIES = f"""WITH {SCORABLE}
SELECT seq, account_id, country, count(*) OVER earlier AS prior_count,
       count(DISTINCT country) OVER earlier AS known_countries
FROM scorable WINDOW earlier AS ({BY_EVENT_TIME} {PRECEDING_ROWS_FRAME})
QUALIFY prior_count > 0 AND count(DISTINCT country) OVER ({BY_EVENT_TIME}) > known_countries"""

ACCOUNT_TAKEOVERS = f"""WITH {SCORABLE}
SELECT seq, account_id, device_id, amount,
       count(DISTINCT nullif(device_id, '')) OVER earlier AS known_devices
FROM scorable WINDOW earlier AS ({BY_EVENT_TIME} {PRECEDING_ROWS_FRAME})
QUALIFY amount >= 2000 AND count(*) OVER earlier > 0
    AND count(DISTINCT nullif(device_id, '')) OVER ({BY_EVENT_TIME}) > known_devices"""

PERSONAL_AMOUNT_OUTLIERS = f"""WITH {SCORABLE}
SELECT seq, account_id, amount,
       avg(amount) OVER earlier + 3 * stddev_samp(amount) OVER earlier AS amount_limit,
       count(*) OVER earlier AS prior_count
FROM scorable WINDOW earlier AS ({BY_EVENT_TIME} {PRECEDING_ROWS_FRAME})
QUALIFY prior_count >= 5 AND amount - amount_limit > 0.005"""

VELOCITY_BURSTS = f"""{WITH_SCORED}
SELECT arg_min(seq, prior_count) AS first_seq, account_id, min(timestamp_ms) AS start_ms,
       max(timestamp_ms) AS end_ms, count(*) AS txns, sum(amount) AS total_amount,
       count(DISTINCT merchant_id) AS merchant_count
FROM (SELECT *, sum((recent_count < 10)::INT) OVER ({BY_EVENT_TIME}) AS burst FROM scored)
WHERE recent_count >= 10 GROUP BY account_id, burst"""

CARD_TESTING_CASHOUTS = f"""WITH {SCORABLE}
SELECT large.seq, account_id, large.amount, count(*) AS probes,
       min(probe.timestamp_ms) AS first_probe_ms,
       last(probe.merchant_id ORDER BY probe.timestamp_ms, probe.seq) AS probe_merchant_id
FROM scorable large JOIN scorable probe USING (account_id)
WHERE large.amount >= 2000 AND probe.amount < 2 AND probe.timestamp_ms >= large.timestamp_ms - 600000
  AND [probe.timestamp_ms, probe.seq] < [large.timestamp_ms, large.seq]
GROUP BY ALL HAVING probes >= 5"""

TRAVEL_CORRIDORS = f"""{WITH_SCORED}
SELECT prev_country AS from_country, country AS to_country, count(*) AS crossings,
       count(points[4]) AS impossible, count(points[5]) AS risky_border,
       count(DISTINCT account_id) AS account_count, count(*) FILTER (is_fraud) AS labelled_fraud
FROM scored WHERE crossing GROUP BY ALL"""
