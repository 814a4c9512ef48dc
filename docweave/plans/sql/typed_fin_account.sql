-- Good typed rows of fin_account: lines with enough fields whose every typed field passes its rule.
WITH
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
SELECT account_id, district_id, create_Date, frequency FROM fin_account_good
