-- Clients connected by shared accounts, with the accounts and loans of each group.
, held AS (
  SELECT DISTINCT client_id, account_id FROM typed_disp
  WHERE client_id IN (SELECT client_id FROM typed_client) AND account_id IN (SELECT account_id FROM typed_account)
),
reached AS (
  SELECT DISTINCT client_id, client_id AS other FROM typed_client
  UNION
  SELECT r.client_id, b.client_id FROM reached r JOIN held a ON a.client_id = r.other JOIN held b ON b.account_id = a.account_id
),
grouped AS (SELECT client_id, min(other) AS group_id FROM reached GROUP BY client_id),
lent AS (SELECT DISTINCT group_id, account_id FROM grouped JOIN held USING (client_id))
SELECT client_id, group_id,
       (SELECT count(*) FROM grouped m WHERE m.group_id = g.group_id) AS clients,
       (SELECT count(*) FROM lent a WHERE a.group_id = g.group_id) AS accounts,
       (SELECT count(*) FROM lent a JOIN typed_loan USING (account_id) WHERE a.group_id = g.group_id) AS loans,
       coalesce((SELECT sum(amount) FROM lent a JOIN typed_loan USING (account_id) WHERE a.group_id = g.group_id), 0) AS loan_amount
FROM grouped g
