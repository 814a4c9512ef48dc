-- Client rows joined to accounts by the account id inside their disposition; NULL when missing.
WITH
fin_client_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_client
),
fin_client_typed AS (
  SELECT line, coalesce(len(f), 0) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS client_id,
         CASE WHEN regexp_matches(f[2], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})') AND CAST(regexp_extract(f[2], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER) >= 1 THEN CAST(make_date(CAST(regexp_extract(f[2], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER), 1, 1) + to_months(CAST(regexp_extract(f[2], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER) - 1) + to_days(CAST(regexp_extract(f[2], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER) - 1) AS DATE) END AS birth_date,
         f[3] AS gender,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS district_id
  FROM fin_client_cut
),
fin_client_parsed AS (
  SELECT *, CASE WHEN n_fields < 4 THEN 'short' WHEN client_id IS NULL THEN 'client_id' WHEN birth_date IS NULL THEN 'birth_date' WHEN district_id IS NULL THEN 'district_id' END AS reason
  FROM fin_client_typed
),
fin_client_good AS (
  SELECT client_id, birth_date, gender, district_id FROM fin_client_parsed WHERE reason IS NULL
),
fin_disp_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_disp
),
fin_disp_typed AS (
  SELECT line, coalesce(len(f), 0) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS disp_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS client_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS account_id,
         f[4] AS disp_type
  FROM fin_disp_cut
),
fin_disp_parsed AS (
  SELECT *, CASE WHEN n_fields < 4 THEN 'short' WHEN disp_id IS NULL THEN 'disp_id' WHEN client_id IS NULL THEN 'client_id' WHEN account_id IS NULL THEN 'account_id' END AS reason
  FROM fin_disp_typed
),
fin_disp_good AS (
  SELECT disp_id, client_id, account_id, disp_type FROM fin_disp_parsed WHERE reason IS NULL
),
fin_account_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_account
),
fin_account_typed AS (
  SELECT line, coalesce(len(f), 0) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS account_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS district_id,
         CASE WHEN regexp_matches(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})') AND CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER) >= 1 THEN CAST(make_date(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER), 1, 1) + to_months(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER) - 1) + to_days(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER) - 1) AS DATE) END AS create_Date,
         f[4] AS frequency
  FROM fin_account_cut
),
fin_account_parsed AS (
  SELECT *, CASE WHEN n_fields < 4 THEN 'short' WHEN account_id IS NULL THEN 'account_id' WHEN district_id IS NULL THEN 'district_id' WHEN create_Date IS NULL THEN 'create_Date' END AS reason
  FROM fin_account_typed
),
fin_account_good AS (
  SELECT account_id, district_id, create_Date, frequency FROM fin_account_parsed WHERE reason IS NULL
)
SELECT c.client_id, d.disp_id, CASE WHEN a.account_id IS NOT NULL THEN struct_pack(account_id := a.account_id, district_id := a.district_id, create_Date := a.create_Date, frequency := a.frequency) END AS account
FROM fin_client_good c
LEFT JOIN fin_disp_good d ON d.client_id = c.client_id
LEFT JOIN fin_account_good a ON a.account_id = d.account_id
