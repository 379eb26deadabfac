-- Normal forms (trimmed, lower-cased) spelled two or more ways across the three country extracts.
WITH allnames AS (
  SELECT Country_region AS spelling, 'daily_country' AS tbl, COUNT(*) AS rows FROM daily_country GROUP BY 1
  UNION ALL
  SELECT Country_region, 'country_snapshot', COUNT(*) FROM country_snapshot GROUP BY 1
  UNION ALL
  SELECT Country_Region, 'country_latest', COUNT(*) FROM country_latest GROUP BY 1
),
n AS (SELECT *, lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS normal_form FROM allnames WHERE spelling IS NOT NULL),
q AS (SELECT normal_form FROM n GROUP BY 1 HAVING COUNT(DISTINCT spelling) >= 2)
SELECT normal_form, spelling, tbl AS "table", CAST(rows AS BIGINT) AS rows
FROM n WHERE normal_form IN (SELECT normal_form FROM q)
