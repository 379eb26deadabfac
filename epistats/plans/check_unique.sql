-- Snapshot country names found in two or more rows.
SELECT Country_region AS value, CAST(COUNT(*) AS BIGINT) AS rows
FROM country_snapshot WHERE Country_region IS NOT NULL
GROUP BY 1 HAVING COUNT(*) > 1
