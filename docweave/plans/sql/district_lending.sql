-- Clients, accounts and loans per district row, and per district that only clients or accounts name.
, places AS (SELECT DISTINCT * FROM typed_district),
known AS (
  SELECT district_id, district_name, num_inhabitants, unemployment_rate96 FROM places
  UNION ALL
  SELECT DISTINCT district_id, NULL, NULL, NULL
  FROM (SELECT district_id FROM typed_client UNION SELECT district_id FROM typed_account)
  WHERE district_id NOT IN (SELECT district_id FROM places)
)
SELECT district_id, district_name, num_inhabitants, unemployment_rate96,
       (SELECT count(DISTINCT client_id) FROM typed_client c WHERE c.district_id = k.district_id) AS clients,
       (SELECT count(DISTINCT account_id) FROM typed_account a WHERE a.district_id = k.district_id) AS accounts,
       (SELECT count(*) FROM typed_loan l JOIN (SELECT DISTINCT account_id, district_id FROM typed_account) a USING (account_id)
        WHERE a.district_id = k.district_id) AS loans,
       coalesce((SELECT sum(amount) FROM typed_loan l JOIN (SELECT DISTINCT account_id, district_id FROM typed_account) a USING (account_id)
        WHERE a.district_id = k.district_id), 0) AS loan_amount
FROM known k
