-- Good typed rows of fin_client: lines with enough fields whose every typed field passes its rule.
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
)
SELECT client_id, birth_date, gender, district_id FROM fin_client_good
