-- Good typed rows of fin_card: lines with enough fields whose every typed field passes its rule.
WITH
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
)
SELECT card_id, disp_id, card_type, issued_date FROM fin_card_good
