-- Days whose closing balance does not follow from the last one and the day's amounts.
, days AS (
  SELECT account_id, trans_date,
         sum(CAST(round(amount * 100) AS BIGINT)) AS amount_cents,
         CAST(round(last(balance ORDER BY transaction_id, balance) * 100) AS BIGINT) AS balance_cents
  FROM (SELECT DISTINCT * FROM typed_trans)
  GROUP BY account_id, trans_date
), following AS (
  SELECT *, lag(balance_cents) OVER (PARTITION BY account_id ORDER BY trans_date) AS previous_cents FROM days
)
SELECT account_id, trans_date, previous_cents, CAST(amount_cents AS BIGINT) AS amount_cents, balance_cents,
       CAST(balance_cents - previous_cents - amount_cents AS BIGINT) AS missing_cents
FROM following
WHERE balance_cents - previous_cents - amount_cents != 0
