-- Monthly statements per account in cents, quiet months between the first and the last included.
, moved AS (
  SELECT account_id, CAST(date_trunc('month', trans_date) AS DATE) AS month, CAST(round(amount * 100) AS BIGINT) AS cents
  FROM typed_trans WHERE account_id IN (SELECT account_id FROM typed_account)
),
calendar AS (
  SELECT account_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM moved GROUP BY account_id
),
monthly AS (
  SELECT account_id, month, count(cents) AS n,
         coalesce(sum(cents) FILTER (cents > 0), 0) AS credits, coalesce(sum(cents) FILTER (cents < 0), 0) AS debits
  FROM calendar LEFT JOIN moved USING (account_id, month) GROUP BY account_id, month
)
SELECT account_id, month, n AS n_transactions,
       sum(credits + debits) OVER so_far - credits - debits AS opening_cents,
       credits AS credits_cents, debits AS debits_cents,
       sum(credits + debits) OVER so_far AS closing_cents
FROM monthly WINDOW so_far AS (PARTITION BY account_id ORDER BY month)
