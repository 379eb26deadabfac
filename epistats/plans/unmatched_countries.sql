-- Daily country names with no exact snapshot match, and whether a trimmed, lower-cased match exists.
WITH c AS (SELECT Country_region, COUNT(*) AS rows FROM daily_country GROUP BY 1),
s AS (SELECT DISTINCT Country_region AS n FROM country_snapshot),
sn AS (SELECT DISTINCT lower(regexp_replace(n, '^\s+|\s+$', '', 'g')) AS nn FROM s)
SELECT c.Country_region, CAST(c.rows AS BIGINT) AS rows,
       EXISTS (SELECT 1 FROM sn WHERE sn.nn = lower(regexp_replace(c.Country_region, '^\s+|\s+$', '', 'g'))) AS near_match
FROM c
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.n = c.Country_region)
