-- County-level vs. daily-feed confirmed totals of the federal country, per day.
WITH c AS (SELECT Country_Region AS Country, Date, SUM(Confirmed) AS cc
           FROM (SELECT DISTINCT * FROM county_daily) t GROUP BY 1, 2),
names AS (SELECT DISTINCT Country_Region AS n FROM county_daily),
d AS (SELECT Country_region AS Country, Date, SUM(Confirmed) AS dc
      FROM (SELECT DISTINCT * FROM daily_country WHERE Country_region IN (SELECT n FROM names)) t GROUP BY 1, 2)
SELECT COALESCE(c.Country, d.Country) AS Country, COALESCE(c.Date, d.Date) AS Date,
       CAST(c.cc AS BIGINT) AS county_confirmed, CAST(d.dc AS BIGINT) AS country_confirmed,
       CAST(c.cc - d.dc AS BIGINT) AS difference
FROM c FULL OUTER JOIN d ON c.Country = d.Country AND c.Date = d.Date
