"""Reference SQL (DuckDB) for the transaction jobs, used by the tests as an oracle.

Each constant reads the landed tables as views named after them and states the
result of the job of the same name in ``keyloom.plans.transactions``.
"""

# Transactions decoded by the balance job's rules, one row per position, with the
# first failed rule as ``reason`` (null when accepted).
DECODED_TRANSACTIONS = r"""
WITH src AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM bank_transactions
), parsed AS (
  SELECT topic, "partition", "offset", key, value, "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM src
), fields AS (
  SELECT *, json_type(j, '$.amount') AS a_type, json_type(j, '$.time') AS t_type,
         CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS ttext,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name
  FROM parsed
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ttext, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
         THEN (try_strptime(substr(ttext, 1, 19), '%Y-%m-%dT%H:%M:%S')
               + to_milliseconds(CAST(rpad(substr(coalesce(regexp_extract(ttext, '\.(\d+)Z$', 1), ''), 1, 3), 3, '0') AS BIGINT)))::TIMESTAMPTZ
    END AS time,
    CAST(CASE
      WHEN a_type IN ('BIGINT', 'UBIGINT') THEN coalesce(TRY_CAST(json_extract_string(j, '$.amount') AS BIGINT), 0)
      WHEN a_type IN ('DOUBLE', 'HUGEINT') THEN coalesce(TRY_CAST(trunc(CAST(json_extract_string(j, '$.amount') AS DOUBLE)) AS BIGINT), 0)
      WHEN a_type = 'VARCHAR' THEN coalesce(TRY_CAST(json_extract_string(j, '$.amount') AS BIGINT),
                                        TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.amount') AS DOUBLE)) AS BIGINT), 0)
      WHEN a_type = 'BOOLEAN' THEN CASE WHEN json_extract_string(j, '$.amount') = 'true' THEN 1 ELSE 0 END
      ELSE 0 END AS BIGINT) AS amount
  FROM fields
)
SELECT topic, "partition", "offset", key, value, "timestamp", name, amount, time,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN j IS NULL THEN 'malformed_json'
       WHEN a_type IS NULL THEN 'missing_amount'
       WHEN t_type IS NULL THEN 'missing_time'
       WHEN time IS NULL THEN 'bad_time' END AS reason
FROM typed
"""


def _with_decoded(body: str) -> str:
    return f"WITH decoded AS ({DECODED_TRANSACTIONS})\n{body}"


TRANSACTIONS_DECODE = _with_decoded(
    'SELECT "partition", "offset", key, name, amount, time FROM decoded WHERE reason IS NULL'
)

TRANSACTION_REJECTS = _with_decoded(
    'SELECT "partition", "offset", key, value, reason FROM decoded WHERE reason IS NOT NULL'
)

ACCOUNT_BALANCE = _with_decoded(
    """SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM decoded WHERE reason IS NULL AND key IS NOT NULL GROUP BY key"""
)

BALANCE_AS_OF = _with_decoded(
    """SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM decoded WHERE reason IS NULL AND key IS NOT NULL
  AND "timestamp" <= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY key"""
)

BALANCE_SAMPLE = _with_decoded(
    """SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM decoded WHERE reason IS NULL AND key IS NOT NULL
  AND CAST(('0x' || substr(md5('7:' || key), 1, 8)) AS BIGINT) < 42949672
GROUP BY key"""
)

KEYED_AGGREGATE = _with_decoded(
    """SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS total,
       min(amount) AS min_amount, max(amount) AS max_amount,
       min(time) AS first_time, max(time) AS last_time
FROM decoded WHERE reason IS NULL AND key IS NOT NULL GROUP BY key"""
)

RUNNING_AGGREGATE = _with_decoded(
    """SELECT key, "partition", "offset",
       count(*) OVER w AS count,
       CAST(sum(amount) OVER w AS BIGINT) AS balance,
       greatest(max(time) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM decoded WHERE reason IS NULL AND key IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

LOWEST_RUNNING_BALANCE = _with_decoded(
    """, hist AS (
  SELECT key, "partition", "offset",
         sum(amount) OVER (PARTITION BY key ORDER BY "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM decoded WHERE reason IS NULL AND key IS NOT NULL
)
SELECT key, CAST(min(balance) AS BIGINT) AS lowest_balance,
       arg_min("offset", (balance, "offset")) AS at_offset,
       CAST(arg_max(balance, ("partition", "offset")) AS BIGINT) AS final_balance
FROM hist GROUP BY key"""
)

OUT_OF_ORDER_TRANSACTIONS = _with_decoded(
    """, prev AS (
  SELECT key, time,
         max(time) OVER (PARTITION BY key ORDER BY "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM decoded WHERE reason IS NULL AND key IS NOT NULL
)
SELECT key, count(*) AS records,
       count(*) FILTER (WHERE time < prev_max) AS out_of_order,
       coalesce(max(epoch_ms(prev_max) - epoch_ms(time)) FILTER (WHERE time < prev_max), 0) AS max_delay_ms
FROM prev GROUP BY key"""
)

TABLE_TO_JSON = _with_decoded(
    """, bal AS (
  SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
         greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
  FROM decoded WHERE reason IS NULL AND key IS NOT NULL GROUP BY key
)
SELECT key, '{"count":' || count || ',"balance":' || balance || ',"time":"'
       || strftime(time, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_ms(time) % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(((epoch_ms(time) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0') END
       || 'Z"}' AS value
FROM bal"""
)

TOPIC_REPLAY = """
SELECT DISTINCT ON ("offset") key, value, topic, "partition", "offset", "timestamp"
FROM bank_transactions
WHERE topic = 'bank-tx' AND "partition" = 0 AND "offset" >= 15
  AND "offset" IN (SELECT DISTINCT "offset" FROM bank_transactions
                   WHERE topic = 'bank-tx' AND "partition" = 0 AND "offset" >= 15
                   ORDER BY "offset" LIMIT 500)
"""

TOPIC_REPLAY_FROM_TIME = """
WITH starts AS (
  SELECT "partition", min("offset") AS start_offset FROM bank_transactions
  WHERE topic = 'bank-tx' AND "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY "partition"
)
SELECT DISTINCT ON (b."partition", b."offset") b.key, b.value, b.topic, b."partition", b."offset", b."timestamp"
FROM bank_transactions b JOIN starts s ON b."partition" = s."partition"
WHERE b.topic = 'bank-tx' AND b."offset" >= s.start_offset
"""

GENERATE_TRANSACTIONS = """
WITH keys AS (SELECT DISTINCT key FROM bank_transactions WHERE key IS NOT NULL),
rows AS (SELECT key, seq FROM keys, range(10) t(seq)),
h AS (
  SELECT key, CAST(seq AS INTEGER) AS seq, md5('1:' || key || ':' || seq) AS m FROM rows
), f AS (
  SELECT key, seq,
         CAST(CAST(('0x' || substr(m, 1, 8)) AS BIGINT) % 1000 AS INTEGER) AS amount,
         CAST(('0x' || substr(m, 9, 8)) AS BIGINT) % 24 AS hours,
         CAST(('0x' || substr(m, 17, 8)) AS BIGINT) % 60 AS minutes
  FROM h
)
SELECT key, seq, key AS name, amount,
       TIMESTAMPTZ '2026-03-09 00:00:00+00' - to_minutes(hours * 60 + minutes) AS time,
       '{"name":"' || key || '","amount":' || amount || ',"time":"'
       || strftime(TIMESTAMPTZ '2026-03-09 00:00:00+00' - to_minutes(hours * 60 + minutes), '%Y-%m-%dT%H:%M')
       || ':00.000Z"}' AS value
FROM f
"""
