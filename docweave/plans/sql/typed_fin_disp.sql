-- Good typed rows of fin_disp: lines with enough fields whose every typed field passes its rule.
WITH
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
)
SELECT disp_id, client_id, account_id, disp_type FROM fin_disp_good
