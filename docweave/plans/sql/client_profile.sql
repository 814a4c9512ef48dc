-- Per client document: ids, list sizes and the transaction total in cents.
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
fin_card_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_card
),
fin_card_typed AS (
  SELECT line, coalesce(len(f), 0) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS card_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS disp_id,
         f[3] AS card_type,
         CASE WHEN regexp_matches(f[4], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})') AND CAST(regexp_extract(f[4], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER) >= 1 THEN CAST(make_date(CAST(regexp_extract(f[4], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER), 1, 1) + to_months(CAST(regexp_extract(f[4], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER) - 1) + to_days(CAST(regexp_extract(f[4], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER) - 1) AS DATE) END AS issued_date
  FROM fin_card_cut
),
fin_card_parsed AS (
  SELECT *, CASE WHEN n_fields < 4 THEN 'short' WHEN card_id IS NULL THEN 'card_id' WHEN disp_id IS NULL THEN 'disp_id' WHEN issued_date IS NULL THEN 'issued_date' END AS reason
  FROM fin_card_typed
),
fin_card_good AS (
  SELECT card_id, disp_id, card_type, issued_date FROM fin_card_parsed WHERE reason IS NULL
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
),
fin_loan_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_loan
),
fin_loan_typed AS (
  SELECT line, coalesce(len(f), 0) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS loan_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS account_id,
         CASE WHEN regexp_matches(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})') AND CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER) >= 1 THEN CAST(make_date(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS INTEGER), 1, 1) + to_months(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER) - 1) + to_days(CAST(regexp_extract(f[3], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER) - 1) AS DATE) END AS granted_date,
         CASE WHEN regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS amount,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS duration,
         CASE WHEN regexp_full_match(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS payments,
         f[7] AS status
  FROM fin_loan_cut
),
fin_loan_parsed AS (
  SELECT *, CASE WHEN n_fields < 7 THEN 'short' WHEN loan_id IS NULL THEN 'loan_id' WHEN account_id IS NULL THEN 'account_id' WHEN granted_date IS NULL THEN 'granted_date' WHEN amount IS NULL THEN 'amount' WHEN duration IS NULL THEN 'duration' WHEN payments IS NULL THEN 'payments' END AS reason
  FROM fin_loan_typed
),
fin_loan_good AS (
  SELECT loan_id, account_id, granted_date, amount, duration, payments, status FROM fin_loan_parsed WHERE reason IS NULL
),
fin_order_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_order
),
fin_order_typed AS (
  SELECT line, coalesce(len(f), 0) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS order_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS account_id,
         f[3] AS bank_to,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS account_to,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS amount,
         f[6] AS category
  FROM fin_order_cut
),
fin_order_parsed AS (
  SELECT *, CASE WHEN n_fields < 6 THEN 'short' WHEN order_id IS NULL THEN 'order_id' WHEN account_id IS NULL THEN 'account_id' WHEN account_to IS NULL THEN 'account_to' WHEN amount IS NULL THEN 'amount' END AS reason
  FROM fin_order_typed
),
fin_order_good AS (
  SELECT order_id, account_id, bank_to, account_to, amount, category FROM fin_order_parsed WHERE reason IS NULL
),
fin_trans_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_trans
),
fin_trans_typed AS (
  SELECT line, coalesce(len(f), 0) AS n_fields,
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
),
account_totals AS (
  SELECT a.account_id,
         coalesce(l.n, 0) AS n_loans, coalesce(o.n, 0) AS n_orders,
         coalesce(t.n, 0) AS n_transactions, CAST(coalesce(t.cents, 0) AS BIGINT) AS amount_cents
  FROM fin_account_good a
  LEFT JOIN (SELECT account_id, count(*) AS n FROM fin_loan_good GROUP BY 1) l ON l.account_id = a.account_id
  LEFT JOIN (SELECT account_id, count(*) AS n FROM fin_order_good GROUP BY 1) o ON o.account_id = a.account_id
  LEFT JOIN (SELECT account_id, count(*) AS n, sum(CAST(round(amount * 100) AS BIGINT)) AS cents
             FROM fin_trans_good GROUP BY 1) t ON t.account_id = a.account_id
),
documents AS (
  SELECT c.client_id, d.disp_id, k.card_id, a.account_id, a.n_loans, a.n_orders, a.n_transactions, a.amount_cents
  FROM fin_client_good c
  LEFT JOIN fin_disp_good d ON d.client_id = c.client_id
  LEFT JOIN fin_card_good k ON k.disp_id = d.disp_id
  LEFT JOIN account_totals a ON a.account_id = d.account_id
)
SELECT client_id, disp_id, card_id, account_id, n_loans, n_orders, n_transactions, amount_cents FROM documents
