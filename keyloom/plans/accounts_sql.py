"""Reference SQL (DuckDB) for the account jobs of ``keyloom.plans.accounts``, which the tests compare them with."""

from keyloom.plans.transactions_sql import DECODED_TRANSACTIONS

_ACCEPTED = f"""accepted AS (
  SELECT "partition", "offset", key, amount, time FROM ({DECODED_TRANSACTIONS}) WHERE reason IS NULL AND key IS NOT NULL
)"""

ACCOUNT_STATEMENTS = f"""
WITH {_ACCEPTED}, days AS (
  SELECT key, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS count,
         sum(greatest(amount, 0)) AS money_in, sum(least(amount, 0)) AS money_out
  FROM accepted GROUP BY ALL
), closed AS (
  SELECT *, sum(money_in + money_out) OVER (PARTITION BY key ORDER BY day) AS closing_balance FROM days
)
SELECT key, day, count, CAST(closing_balance - money_in - money_out AS BIGINT) AS opening_balance,
       CAST(money_in AS BIGINT) AS money_in, CAST(money_out AS BIGINT) AS money_out, CAST(closing_balance AS BIGINT) AS closing_balance
FROM closed"""

UNUSUAL_TRANSACTIONS = f"""
WITH {_ACCEPTED}, usual AS (
  SELECT key, quantile_disc(amount, 0.5) AS usual_amount FROM accepted GROUP BY key HAVING count(*) >= 10
), far AS (
  SELECT a.*, usual_amount, abs(amount - usual_amount) AS distance FROM accepted a JOIN usual USING (key)
), spreads AS (
  SELECT key, quantile_disc(distance, 0.5) AS spread FROM far GROUP BY key
)
SELECT "partition", "offset", key, amount, usual_amount, spread FROM far JOIN spreads USING (key) WHERE distance > 10 * spread"""


STATEMENT_CORRECTIONS = f"""
WITH {_ACCEPTED}, dated AS (
  SELECT a.key, a.amount, CAST(a.time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(t."timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrived
  FROM accepted a JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM bank_transactions) t USING ("partition", "offset")
), statements AS (SELECT DISTINCT key, day FROM dated)
SELECT s.key, s.day, count(*) FILTER (arrived > s.day) AS late_records,
       CAST(coalesce(sum(amount) FILTER (arrived <= s.day), 0) AS BIGINT) AS issued_balance, CAST(sum(amount) AS BIGINT) AS closing_balance
FROM statements s JOIN dated d ON d.key = s.key AND d.day <= s.day
GROUP BY s.key, s.day HAVING count(*) FILTER (arrived > s.day) > 0"""
