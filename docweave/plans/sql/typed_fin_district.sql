-- Good typed rows of fin_district: lines with enough fields whose every typed field passes its rule.
WITH
fin_district_cut AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\t+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM fin_district
),
fin_district_typed AS (
  SELECT line, coalesce(len(f), 0) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS district_id,
         f[2] AS district_name,
         f[3] AS region,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS num_inhabitants,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS num_muncipalities_gt499,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS num_muncipalities_500to1999,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS num_muncipalities_2000to9999,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS num_muncipalities_gt10000,
         CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS num_cities,
         CASE WHEN regexp_full_match(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS ratio_urban,
         CASE WHEN regexp_full_match(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS average_salary,
         CASE WHEN regexp_full_match(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS unemployment_rate95,
         CASE WHEN regexp_full_match(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') AND isfinite(TRY_CAST(regexp_replace(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)) THEN TRY_CAST(regexp_replace(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS unemployment_rate96,
         CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END AS num_entrep_per1000,
         CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS num_crimes95,
         CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS num_crimes96
  FROM fin_district_cut
),
fin_district_parsed AS (
  SELECT *, CASE WHEN n_fields < 16 THEN 'short' WHEN district_id IS NULL THEN 'district_id' WHEN num_inhabitants IS NULL THEN 'num_inhabitants' WHEN num_muncipalities_gt499 IS NULL THEN 'num_muncipalities_gt499' WHEN num_muncipalities_500to1999 IS NULL THEN 'num_muncipalities_500to1999' WHEN num_muncipalities_2000to9999 IS NULL THEN 'num_muncipalities_2000to9999' WHEN num_muncipalities_gt10000 IS NULL THEN 'num_muncipalities_gt10000' WHEN num_cities IS NULL THEN 'num_cities' WHEN ratio_urban IS NULL THEN 'ratio_urban' WHEN average_salary IS NULL THEN 'average_salary' WHEN unemployment_rate95 IS NULL THEN 'unemployment_rate95' WHEN unemployment_rate96 IS NULL THEN 'unemployment_rate96' WHEN num_entrep_per1000 IS NULL THEN 'num_entrep_per1000' WHEN num_crimes95 IS NULL THEN 'num_crimes95' WHEN num_crimes96 IS NULL THEN 'num_crimes96' END AS reason
  FROM fin_district_typed
),
fin_district_good AS (
  SELECT district_id, district_name, region, num_inhabitants, num_muncipalities_gt499, num_muncipalities_500to1999, num_muncipalities_2000to9999, num_muncipalities_gt10000, num_cities, ratio_urban, average_salary, unemployment_rate95, unemployment_rate96, num_entrep_per1000, num_crimes95, num_crimes96 FROM fin_district_parsed WHERE reason IS NULL
)
SELECT district_id, district_name, region, num_inhabitants, num_muncipalities_gt499, num_muncipalities_500to1999, num_muncipalities_2000to9999, num_muncipalities_gt10000, num_cities, ratio_urban, average_salary, unemployment_rate95, unemployment_rate96, num_entrep_per1000, num_crimes95, num_crimes96 FROM fin_district_good
