"""DuckDB reference queries for the plans in :mod:`riskloom.plans.monitoring` with exact results."""

from riskloom.plans.inputs_sql import (
    ACCEPTED,
    ARRIVAL_DAY,
    PRECEDING_ROWS_FRAME,
    WITH_SCORED_MESSAGES,
)

CONSUMER_LAG = """
WITH ends AS (SELECT partition_id, max(msg_offset) + 1 AS end_offset FROM raw_messages GROUP BY 1),
lags AS (
    SELECT group_id, greatest(end_offset - committed_offset, 0) AS behind
    FROM consumer_offsets JOIN ends USING (partition_id) WHERE committed_offset IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_id, partition_id ORDER BY committed_ms DESC, committed_offset DESC) = 1)
SELECT group_id, count(behind) AS partitions_counted, sum(behind)::BIGINT AS total_lag,
       max(behind) AS max_lag,
       CASE WHEN total_lag <= 1000 THEN 'PASS' WHEN total_lag > 10000 THEN 'FAIL' ELSE 'WARN' END
           AS status
FROM (SELECT DISTINCT group_id FROM consumer_offsets) LEFT JOIN lags USING (group_id)
GROUP BY group_id"""

# The probe adds one message, one scored row and one alert.
DEPLOYMENT_CHECKS = f"""{WITH_SCORED_MESSAGES},
checks AS (
    SELECT 'raw' AS check_name, count(*) + 1 AS observed, 'PASS' AS status FROM raw_messages
    UNION ALL SELECT 'enriched', count(*) + 1, 'PASS' FROM scored
    UNION ALL SELECT 'alerts', count(*) + 1, 'PASS' FROM scored WHERE fraud_detected
    UNION ALL SELECT 'dead_letter', count(*) + (SELECT count(*) FROM dead_letters), 'PASS'
              FROM decoded WHERE NOT ok
    UNION ALL SELECT 'consumer_lag', max(total_lag), coalesce(max(status), 'WARN')
              FROM ({CONSUMER_LAG}) WHERE group_id = 'risk-scorer'
    UNION ALL SELECT 'probe', 1, 'PASS')
SELECT * FROM checks
UNION ALL SELECT 'overall', (status = 'FAIL')::BIGINT, status FROM checks
          WHERE check_name = 'consumer_lag'"""

OUTAGE_TOTALS = f"""{WITH_SCORED_MESSAGES}
SELECT phase, (SELECT count(*) FROM decoded) + sent AS raw, (SELECT count(*) FROM scored) + read AS enriched,
       (SELECT count(*) FROM scored WHERE fraud_detected) + read AS alerts,
       (SELECT count(*) FROM decoded WHERE NOT ok) AS quarantined, (sent - read)::BIGINT AS unread,
       (sent = read)::BIGINT AS probe_alerts, CASE WHEN sent = read THEN 'PASS' ELSE 'WARN' END AS status
FROM (VALUES ('running', 1, 1), ('stopped', 2, 1), ('resumed', 2, 2)) probes(phase, sent, read)"""

DAILY_STAGE_COUNTS = f"""{WITH_SCORED_MESSAGES},
passages AS (
    SELECT {ARRIVAL_DAY} AS arrival_day, stage, count(*) AS n FROM (
        SELECT arrival_ms, 'raw' AS stage FROM raw_messages
        UNION ALL SELECT arrival_ms, 'enriched' FROM scored
        UNION ALL SELECT arrival_ms, 'alerts' FROM scored WHERE fraud_detected
        UNION ALL SELECT arrival_ms, 'dead_letter' FROM decoded WHERE NOT ok
        UNION ALL SELECT arrival_ms, 'dead_letter' FROM dead_letters)
    GROUP BY ALL)
SELECT arrival_day, stage, coalesce(p.n, 0) AS n,
       CASE WHEN p.n IS NULL AND stage <> 'dead_letter' THEN 'WARN' ELSE 'PASS' END AS status
FROM (SELECT DISTINCT arrival_day, unnest(['raw', 'enriched', 'alerts', 'dead_letter']) AS stage
      FROM passages)
LEFT JOIN passages p USING (arrival_day, stage)"""

CONSUMER_LAG_HISTORY = """
SELECT *, CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - committed_offset, 0) END
          AS lag_messages
FROM (SELECT *, (SELECT max(msg_offset) + 1 FROM raw_messages m
                 WHERE m.partition_id = c.partition_id AND arrival_ms <= committed_ms) AS end_offset
      FROM (SELECT group_id, partition_id, committed_ms, max(committed_offset) AS committed_offset
            FROM consumer_offsets WHERE committed_offset IS NOT NULL GROUP BY ALL) c)"""

PARTITION_HEALTH = f"""WITH {ACCEPTED},
top_keys AS (
    SELECT partition_id, msg_key AS top_key, count(*) AS n FROM raw_messages
    WHERE msg_key IS NOT NULL GROUP BY partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY n DESC, msg_key) = 1)
SELECT partition_id, count(*) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       count(*) FILTER (msg_key IS NULL) AS unkeyed,
       count(*) FILTER (ok AND msg_key <> account_id) AS miskeyed,
       top_key, coalesce(max(n), 0) / count(*) AS top_key_share
FROM decoded LEFT JOIN top_keys USING (partition_id) GROUP BY partition_id, top_key"""

LATE_ARRIVALS = f"""WITH {ACCEPTED}
SELECT *, watermark_ms - timestamp_ms AS late_by_ms
FROM (SELECT seq, partition_id, account_id, timestamp_ms,
             max(timestamp_ms) OVER (PARTITION BY partition_id ORDER BY seq {PRECEDING_ROWS_FRAME}) - 10000
                 AS watermark_ms
      FROM accepted)
WHERE timestamp_ms < watermark_ms"""
