"""DuckDB reference queries for :mod:`riskloom.plans.ingest`."""

from riskloom.plans.inputs_sql import ACCEPTED, PAYMENT_FIELDS, decoded, header

PARSED_MESSAGES = f"WITH {ACCEPTED} SELECT seq, {PAYMENT_FIELDS} FROM accepted"

QUARANTINED_MESSAGES = f"""WITH {ACCEPTED}
SELECT seq, msg_key, payload,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN json_type(body) = 'OBJECT' THEN 'bad_field' ELSE 'malformed' END AS reason,
       CASE WHEN reason <> 'bad_field' THEN [] ELSE list_where(
           ['account_id', 'amount', 'country', 'latitude', 'longitude', 'timestamp_ms'],
           [account_id IS NULL, isfinite(amount) IS NOT TRUE, country IS NULL,
            isfinite(latitude) IS NOT TRUE, isfinite(longitude) IS NOT TRUE, timestamp_ms IS NULL])
       END AS bad_fields
FROM decoded WHERE NOT ok"""

DEAD_LETTER_OUTCOMES = f"""WITH {ACCEPTED}, {decoded("dead_letters", "letters")}
SELECT letter_id, msg_key, CASE WHEN ok THEN l.transaction_id END AS transaction_id,
       CASE WHEN NOT ok THEN 'unreadable'
            WHEN coalesce(l.transaction_id, '') = '' THEN 'no_id'
            WHEN l.transaction_id IN (SELECT transaction_id FROM accepted) THEN 'delivered'
            WHEN NOT fits THEN 'too_large'
            WHEN letter_id > min(letter_id) OVER (PARTITION BY ok, fits, l.transaction_id) THEN 'duplicate'
            ELSE 'replayed' END AS outcome
FROM (SELECT *, strlen(payload) <= 1000000 AS fits FROM letters) l"""

CONTRACT_VIOLATIONS = f"""
SELECT seq, field_name, CASE
    WHEN text IS NULL THEN 'null'
    WHEN field_name IN ('amount', 'latitude', 'longitude') AND NOT isfinite(try_cast(text AS DOUBLE))
        THEN 'not_finite'
    WHEN field_name = 'transaction_type'
         AND text NOT IN ('purchase', 'withdrawal', 'transfer', 'refund')
      OR field_name = 'merchant_category'
         AND text NOT IN ('grocery', 'gas_station', 'restaurant', 'online_retail', 'atm',
                          'luxury_goods', 'travel', 'electronics', 'pharmacy', 'entertainment')
      OR field_name = 'fraud_pattern'
         AND text NOT IN ('none', 'high_amount', 'geo_velocity', 'rapid_succession',
                          'unusual_country', 'card_testing', 'account_takeover')
        THEN 'unknown_value' END AS problem
FROM (SELECT seq, COLUMNS(* EXCLUDE (seq, arrival_ms))::VARCHAR FROM transactions)
     UNPIVOT INCLUDE NULLS (text FOR field_name IN ({PAYMENT_FIELDS}))
WHERE problem IS NOT NULL"""

EVENT_TIME_AUDIT = r"""
WITH texts AS (
    SELECT *, CASE WHEN timestamp_ms BETWEEN 0 AND 253402300799999 THEN
                  replace(strftime(epoch_ms(timestamp_ms), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
              END AS canonical_time,
           CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                       || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN epoch_us(try_cast(event_time AS TIMESTAMPTZ)) END AS stated
    FROM transactions)
SELECT seq, canonical_time,
       CASE WHEN canonical_time IS NULL THEN 'no_timestamp'
            WHEN event_time = canonical_time THEN 'same'
            WHEN stated IS NULL THEN 'unreadable'
            WHEN stated = timestamp_ms * 1000 THEN 'equivalent' ELSE 'different' END AS status
FROM texts"""

FIRST_DELIVERIES = """
SELECT seq, transaction_id, account_id, timestamp_ms, count(*) OVER payment AS deliveries,
       count(DISTINCT [amount]) OVER payment > 1 AS amount_conflict,
       max(arrival_ms) OVER payment - min(arrival_ms) OVER payment AS spread_ms
FROM transactions
WINDOW payment AS (PARTITION BY transaction_id, CASE WHEN transaction_id <> '' THEN 0 ELSE seq END)
QUALIFY seq = min(seq) OVER payment"""

PAYLOAD_FIELD_USE = f"""WITH {ACCEPTED},
versioned AS (
    SELECT body, {header("schema_version")} AS schema_version,
           count(*) OVER (PARTITION BY schema_version) AS messages
    FROM accepted)
SELECT schema_version, field_name, count(*) AS present,
       count(*) FILTER (json_type(body, '/' || field_name) = 'NULL') AS null_values,
       count(*) / max(messages) AS share,
       field_name IN regexp_split_to_array('{PAYMENT_FIELDS}', ',\\s+') AS known
FROM (SELECT *, unnest(json_keys(body)) AS field_name FROM versioned)
GROUP BY schema_version, field_name"""
