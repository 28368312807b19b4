"""DuckDB SQL fragments shared by the plans' reference queries.

They reimplement the default rules as simply as possible, with their own constants,
to provide an independent check of the library.
"""

from __future__ import annotations

PAYMENT_FIELDS = """transaction_id, account_id, card_id, amount, currency, transaction_type,
    merchant_id, merchant_name, merchant_category, country, city, latitude, longitude, timestamp_ms,
    event_time, is_fraud, fraud_pattern, device_id, ip_address, session_id"""

_PURCHASE_FIELDS = """coalesce(transaction_id, '') AS transaction_id, account_id,
    coalesce(card_id, '') AS card_id, amount, coalesce(currency, '') AS currency,
    coalesce(merchant_name, '') AS merchant_name,
    coalesce(merchant_category, '') AS merchant_category, country, coalesce(city, '') AS city"""

SCORE_TABLE_FIELDS = f"""{_PURCHASE_FIELDS}, latitude, longitude, timestamp_ms,
    coalesce(event_time, '') AS event_time, coalesce(is_fraud, false) AS is_fraud,
    coalesce(fraud_pattern, '') AS fraud_pattern, risk_score, fraud_detected, fraud_reasons,
    txn_count_lifetime, avg_amount_lifetime, arrival_ms AS detection_ts,
    coalesce(device_id, '') AS device_id, coalesce(ip_address, '') AS ip_address,
    coalesce(session_id, '') AS session_id"""

ALERT_FIELDS = f"""{_PURCHASE_FIELDS}, timestamp_ms, coalesce(event_time, '') AS event_time,
    risk_score, fraud_detected, fraud_reasons, arrival_ms AS detection_ts"""

SCORE_FIELDS = "txn_count_lifetime, avg_amount_lifetime, risk_score, fraud_detected"

IS_SCORABLE = """account_id IS NOT NULL AND country IS NOT NULL AND timestamp_ms IS NOT NULL
    AND isfinite(amount) AND isfinite(latitude) AND isfinite(longitude)"""

BY_EVENT_TIME = "PARTITION BY account_id ORDER BY timestamp_ms, seq"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ARRIVAL_DAY = "CAST(epoch_ms(arrival_ms) AS DATE)"
RULE_NAMES = """['HIGH_AMOUNT', 'SPEND_DEVIATION', 'HIGH_RISK_COUNTRY', 'GEO_VELOCITY',
    'CROSS_BORDER_RISK', 'VELOCITY', 'CARD_TESTING']"""

_RISKY_COUNTRIES = "('NG', 'RO', 'UA', 'VN', 'PK', 'KP', 'IR', 'SY')"

SCORABLE = f"scorable AS (SELECT * FROM transactions WHERE {IS_SCORABLE})"

VERDICTS = """verdicts AS (
    SELECT transaction_id, confirmed_fraud AS verdict, feedback_id, channel FROM model_feedback
    WHERE transaction_id <> '' AND confirmed_fraud IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reported_at DESC, feedback_id DESC) = 1)"""


def round_half_up_sql(expr: str, digits: int) -> str:
    """Build SQL that rounds ``expr`` half up to ``digits`` decimals, allowing for floating-point error."""
    return f"(floor(({expr} + 1e-9) * 1e{digits} + 0.5e0) / 1e{digits})"


def distance_km(lat: str, lon: str) -> str:
    """Build SQL for the great-circle distance in km from the given point to the payment location."""
    haversine = f"""pow(sin(radians(latitude - {lat}) / 2), 2) + cos(radians({lat}))
        * cos(radians(latitude)) * pow(sin(radians(longitude - {lon}) / 2), 2)"""
    return f"""CASE WHEN isfinite({lat}) AND isfinite({lon})
        THEN 2 * 6371 * asin(sqrt(least(greatest({haversine}, 0), 1))) END"""


def header(name: str) -> str:
    """Build SQL that extracts the value of the first message header with key ``name``."""
    return f"list_filter(headers, lambda h: h.key = '{name}')[1].value"


def decoded(source_table: str, cte_name: str = "decoded") -> str:
    """Build a CTE that parses payment fields from ``source_table`` and flags scorable rows as ``ok``."""
    numeric_types = ("DOUBLE", "'DOUBLE', 'BIGINT', 'UBIGINT'")
    field_types = {
        "amount": numeric_types,
        "latitude": numeric_types,
        "longitude": numeric_types,
        "timestamp_ms": ("BIGINT", "'BIGINT', 'UBIGINT'"),
        "is_fraud": ("BOOLEAN", "'BOOLEAN'"),
    }
    field_exprs = []
    for field in map(str.strip, PAYMENT_FIELDS.split(",")):
        sql_type, json_types = field_types.get(field, ("VARCHAR", "'VARCHAR'"))
        field_exprs.append(
            f"""CASE WHEN json_type(body, '$.{field}') IN ({json_types})
            THEN try_cast(json_extract_string(body, '$.{field}') AS {sql_type}) END AS {field}"""
        )
    return f"""{cte_name} AS (
    SELECT *, coalesce({IS_SCORABLE}, false) AS ok
    FROM (SELECT *, {", ".join(field_exprs)}
          FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body
                FROM {source_table})))"""


def history_by_event_time(source_table: str, tiebreaker: str = "seq") -> str:
    """Build the ``history`` CTE in event-time order; ``buffer`` holds the account's previous 50 payments."""
    return f"""history AS (
    SELECT *, {_PRIOR_PAYMENT_COLUMNS}, coalesce(list({{'ts': timestamp_ms, 'amount': amount}})
        OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), []) AS buffer
    FROM {source_table} WINDOW w AS (PARTITION BY account_id ORDER BY timestamp_ms, {tiebreaker}))"""


def history_by_arrival(
    source_table: str, order_by: str = "seq", expired: str = "false"
) -> str:
    """Build the ``history`` CTE in arrival order; ``buffer`` holds prior payments, computed recursively."""
    return f"""numbered AS MATERIALIZED (
    SELECT *, {_PRIOR_PAYMENT_COLUMNS}, {expired} AS after_expiry
    FROM {source_table} WINDOW w AS (PARTITION BY account_id ORDER BY {order_by})),
buffers AS MATERIALIZED (
    SELECT DISTINCT account_id, 0::BIGINT AS prior_count,
           []::STRUCT(ts BIGINT, amount DOUBLE)[] AS buffer
    FROM numbered
    UNION ALL
    SELECT account_id, prior_count + 1, list_append(
               list_filter(buffer, lambda e: e.ts >= timestamp_ms - 300000 AND NOT after_expiry),
               {{'ts': timestamp_ms, 'amount': amount}})[-50:]
    FROM buffers JOIN numbered USING (account_id, prior_count)),
history AS MATERIALIZED (
    SELECT * REPLACE (list_filter(buffer, lambda e: NOT after_expiry) AS buffer,
                      CASE WHEN NOT after_expiry THEN prev_country END AS prev_country)
    FROM numbered JOIN buffers USING (account_id, prior_count))"""


_PRIOR_PAYMENT_COLUMNS = f"""row_number() OVER w - 1 AS prior_count,
    coalesce(avg(amount) OVER (w {PRECEDING_ROWS_FRAME}), amount) AS prior_avg,
    lag(country) OVER w AS prev_country, lag(timestamp_ms) OVER w AS prev_ts,
    lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon"""

# CTEs that derive `scored` from `history`. `points` has one entry per rule, null unless the rule fires.
RULES = f"""measured AS (
    SELECT *, timestamp_ms - prev_ts AS gap_ms, {distance_km("prev_lat", "prev_lon")} AS distance_km,
        CASE WHEN gap_ms > 0 THEN distance_km / (gap_ms / 3600000) END AS speed_kmh,
        coalesce(prev_country NOT IN ('', country) AND prev_ts <> 0
                 AND gap_ms > 0 AND gap_ms < 1800000, false) AS crossing,
        len(list_filter(buffer, lambda e: e.ts >= timestamp_ms - 300000))::INT AS recent_count,
        len(list_filter(buffer, lambda e: e.ts >= timestamp_ms - 300000 AND e.amount < 2))::INT
            AS micro_count
    FROM history),
judged AS (
    SELECT *, [
        CASE WHEN amount >= 2000 THEN least(0.4e0, (amount - 2000) / 10000) END,
        CASE WHEN prior_count >= 5 AND amount > 5 * prior_avg THEN 0.2e0 END,
        CASE WHEN country IN {_RISKY_COUNTRIES} THEN 0.25e0 END,
        CASE WHEN crossing AND speed_kmh > 900 THEN 0.6e0 END,
        CASE WHEN crossing AND speed_kmh <= 900
              AND (country IN {_RISKY_COUNTRIES} OR prev_country IN {_RISKY_COUNTRIES}) THEN 0.3e0 END,
        CASE WHEN recent_count >= 10 THEN least(0.5e0, 0.1e0 * (recent_count - 9)) END,
        CASE WHEN micro_count >= 5 THEN 0.5e0 END] AS points
    FROM measured),
summed AS (
    SELECT *, list_reduce(points, lambda s, p: s + coalesce(p, 0), 0e0) AS raw_score,
        list_transform(points, lambda p: p IS NOT NULL) AS fires
    FROM judged),
scored AS (
    SELECT *, prior_count + 1 AS txn_count_lifetime, {round_half_up_sql("prior_avg", 2)} AS avg_amount_lifetime,
        {round_half_up_sql("raw_score", 3)} AS risk_score, raw_score >= 0.5 AS fraud_detected,
        list_sort(list_where({RULE_NAMES}, fires)) AS fired_rules,
        list_where([
            printf('HIGH_AMOUNT:%.2f', {round_half_up_sql("amount", 2)}),
            printf('SPEND_DEVIATION:%.2f_vs_avg_%.2f', {round_half_up_sql("amount", 2)}, avg_amount_lifetime),
            'HIGH_RISK_COUNTRY:' || country,
            printf('GEO_VELOCITY:%s->%s dist=%.0fkm time=%dmin implied_speed=%.0fkm/h', prev_country,
                   country, {round_half_up_sql("distance_km", 0)}, gap_ms // 60000, {round_half_up_sql("speed_kmh", 0)}),
            'CROSS_BORDER_RISK:' || prev_country || '->' || country,
            'VELOCITY:' || recent_count || '_txns_in_5min',
            'CARD_TESTING:' || micro_count || '_micro_txns_in_10min'], fires) AS fraud_reasons
    FROM summed)"""

ACCEPTED = f"{decoded('raw_messages')}, accepted AS (SELECT * FROM decoded WHERE ok)"

WITH_SCORED = f"WITH {SCORABLE}, {history_by_event_time('scorable')}, {RULES}"
WITH_SCORED_LIVE = (
    f"WITH RECURSIVE {SCORABLE}, {history_by_arrival('scorable')}, {RULES}"
)
WITH_SCORED_MESSAGES = (
    f"WITH RECURSIVE {ACCEPTED}, {history_by_arrival('accepted')}, {RULES}"
)


def episodes(condition: str) -> str:
    """Build the ``episodes`` CTE: scored rows matching ``condition``, sessionized with a 30-minute gap."""
    return f"""episodes AS (
    SELECT *, sum(opens::INT) OVER ({BY_EVENT_TIME}) AS episode
    FROM (SELECT *, coalesce(timestamp_ms - lag(timestamp_ms) OVER ({BY_EVENT_TIME}) > 1800000, true)
              AS opens
          FROM scored WHERE {condition}))"""
