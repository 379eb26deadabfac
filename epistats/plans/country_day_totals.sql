-- One row per country and day over distinct rows: areas (NULL counted once), rows and summed measures.
WITH dd AS (SELECT DISTINCT * FROM daily_country)
SELECT Date, Country_region AS Country,
       CAST(COUNT(DISTINCT Province_State) + MAX(CASE WHEN Province_State IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS areas,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(Confirmed) AS BIGINT) AS Confirmed, CAST(SUM(Deaths) AS BIGINT) AS Deaths,
       CAST(SUM(Recovered) AS BIGINT) AS Recovered, CAST(SUM(Active) AS BIGINT) AS Active,
       CAST(SUM(New_cases) AS BIGINT) AS New_cases, CAST(SUM(New_deaths) AS BIGINT) AS New_deaths,
       CAST(SUM(New_recovered) AS BIGINT) AS New_recovered
FROM dd GROUP BY 1, 2
