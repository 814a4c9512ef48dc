-- Per loan row, the account's transactions before the day it was granted.
, numbered AS (SELECT row_number() OVER () AS n, * FROM typed_loan)
SELECT any_value(l.loan_id) AS loan_id, any_value(l.account_id) AS account_id, any_value(l.granted_date) AS granted_date,
       any_value(l.status) AS status, count(t.transaction_id) AS n_transactions,
       coalesce(sum(t.amount) FILTER (t.amount > 0), 0) AS credits, coalesce(sum(t.amount) FILTER (t.amount < 0), 0) AS debits,
       min(t.balance) AS lowest_balance,
       first(t.balance ORDER BY t.trans_date DESC, t.transaction_id DESC, t.balance DESC) AS last_balance
FROM numbered l LEFT JOIN typed_trans t ON t.account_id = l.account_id AND t.trans_date < l.granted_date
GROUP BY l.n
