-- Client ids cut into 64 ranges of about equal content.
, placed AS (
  SELECT c.client_id, a.account_id
  FROM typed_client c
  LEFT JOIN typed_disp d ON d.client_id = c.client_id
  LEFT JOIN typed_card k ON k.disp_id = d.disp_id
  LEFT JOIN typed_account a ON a.account_id = d.account_id
), held AS (
  SELECT account_id, count(*) AS n
  FROM (SELECT account_id FROM typed_loan UNION ALL SELECT account_id FROM typed_order UNION ALL SELECT account_id FROM typed_trans)
  GROUP BY account_id
), clients AS (
  SELECT client_id, count(*) AS documents, sum(coalesce(n, 0)) AS elements
  FROM placed LEFT JOIN held USING (account_id)
  GROUP BY client_id
), placed_clients AS (
  SELECT *, sum(documents + elements) OVER (ORDER BY client_id) - documents - elements AS before,
         sum(documents + elements) OVER () AS whole
  FROM clients
)
SELECT CAST(64 * before // whole AS INTEGER) AS range_id, min(client_id) AS first_client_id, max(client_id) AS last_client_id,
       count(*) AS clients, CAST(sum(documents) AS BIGINT) AS documents, CAST(sum(elements) AS BIGINT) AS elements
FROM placed_clients
GROUP BY 1
