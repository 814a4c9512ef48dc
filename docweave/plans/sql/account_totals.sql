-- Per account of the account export: transaction count, cents and latest date.
WITH
fin_account_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_account
),
fin_account_typed AS (
  SELECT line, len(f) AS n_fields,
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
),
fin_trans_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_trans
),
fin_trans_typed AS (
  SELECT line, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS transaction_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS account_id,
         CASE WHEN regexp_matches(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})') AND CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER) >= 1 THEN CAST(make_date(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER), 1, 1) + to_months(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER) - 1) + to_days(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER) - 1) AS DATE) END AS trans_date,
         CASE WHEN regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS amount,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS balance,
         f[6] AS trans_type,
         f[7] AS operation,
         f[8] AS category,
         f[9] AS other_bank_id,
         CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS other_account_id
  FROM fin_trans_cut
),
fin_trans_parsed AS (
  SELECT *, CASE WHEN n_fields < 10 THEN 'short' WHEN transaction_id IS NULL THEN 'transaction_id' WHEN account_id IS NULL THEN 'account_id' WHEN trans_date IS NULL THEN 'trans_date' WHEN amount IS NULL THEN 'amount' WHEN balance IS NULL THEN 'balance' WHEN other_account_id IS NULL THEN 'other_account_id' END AS reason
  FROM fin_trans_typed
),
fin_trans_good AS (
  SELECT transaction_id, account_id, trans_date, amount, balance, trans_type, operation, category, other_bank_id, other_account_id FROM fin_trans_parsed WHERE reason IS NULL
)
SELECT a.account_id, coalesce(t.n, 0) AS n_transactions, CAST(coalesce(t.cents, 0) AS BIGINT) AS amount_cents,
       t.last_date AS last_trans_date
FROM (SELECT DISTINCT account_id FROM fin_account_good) a
LEFT JOIN (SELECT account_id, count(*) AS n, sum(CAST(round(amount * 100) AS BIGINT)) AS cents, max(trans_date) AS last_date
           FROM fin_trans_good GROUP BY account_id) t ON t.account_id = a.account_id
