-- Countries whose rows carry two or more distinct non-NULL region labels.
WITH l AS (SELECT Country_region, WHO_Region, COUNT(*) AS rows FROM daily_country
           WHERE WHO_Region IS NOT NULL GROUP BY 1, 2)
SELECT Country_region, WHO_Region, CAST(rows AS BIGINT) AS rows FROM l
WHERE Country_region IN (SELECT Country_region FROM l GROUP BY 1 HAVING COUNT(*) >= 2)
