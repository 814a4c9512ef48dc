-- Good typed rows of fin_order: lines with enough fields whose every typed field passes its rule.
WITH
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
)
SELECT order_id, account_id, bank_to, account_to, amount, category FROM fin_order_good
