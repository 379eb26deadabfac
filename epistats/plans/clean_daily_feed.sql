-- The daily feed with each country's commonest spelling and region label, and one row per area and day.
WITH d AS (SELECT *, lower(regexp_replace(Country_region, '^\s+|\s+$', '', 'g')) AS normal FROM daily_country),
names AS (
  SELECT normal, Country_region AS Country FROM d GROUP BY normal, Country_region
  QUALIFY ROW_NUMBER() OVER (PARTITION BY normal ORDER BY COUNT(*) DESC, Country_region) = 1
),
regions AS (
  SELECT normal, WHO_Region FROM d WHERE WHO_Region IS NOT NULL GROUP BY normal, WHO_Region
  QUALIFY ROW_NUMBER() OVER (PARTITION BY normal ORDER BY COUNT(*) DESC, WHO_Region) = 1
),
r AS (
  SELECT Date, Country, Province_State, Confirmed, Deaths, Recovered, Active, New_cases, New_deaths, New_recovered, regions.WHO_Region
  FROM d JOIN names USING (normal) LEFT JOIN regions USING (normal)
)
SELECT Date, Country, Province_State, MAX(Confirmed) AS Confirmed, MAX(Deaths) AS Deaths, MAX(Recovered) AS Recovered, MAX(Active) AS Active,
       MAX(New_cases) AS New_cases, MAX(New_deaths) AS New_deaths, MAX(New_recovered) AS New_recovered, ANY_VALUE(WHO_Region) AS WHO_Region
FROM r WHERE Province_State IS NOT NULL GROUP BY Date, Country, Province_State
UNION ALL
SELECT DISTINCT * FROM r WHERE Province_State IS NULL
