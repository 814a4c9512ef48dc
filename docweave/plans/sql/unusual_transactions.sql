-- Payments above ten times the average of the account's payments in the year before.
, payments AS (
  SELECT row_number() OVER () AS row_id, transaction_id, account_id, trans_date,
         CAST(round(-amount * 100) AS BIGINT) AS payment_cents
  FROM typed_trans
  WHERE amount < 0
)
SELECT p.transaction_id, p.account_id, p.trans_date, p.payment_cents,
       count(*) AS n_before, CAST(sum(h.payment_cents) AS BIGINT) AS cents_before
FROM payments p
JOIN payments h ON h.account_id = p.account_id AND h.trans_date BETWEEN p.trans_date - 365 AND p.trans_date - 1
GROUP BY p.row_id, p.transaction_id, p.account_id, p.trans_date, p.payment_cents
HAVING count(*) >= 5 AND p.payment_cents * count(*) > 10 * sum(h.payment_cents)
