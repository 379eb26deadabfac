-- New cases, deaths and recoveries per region and Sunday-start week.
WITH dd AS (SELECT DISTINCT * FROM daily_country)
SELECT CAST(Date - CAST(dayofweek(Date) AS INTEGER) AS DATE) AS Week_date, WHO_Region,
       CAST(COUNT(DISTINCT Country_region) AS BIGINT) AS countries,
       CAST(SUM(New_cases) AS BIGINT) AS New_cases,
       CAST(SUM(New_deaths) AS BIGINT) AS New_deaths,
       CAST(SUM(New_recovered) AS BIGINT) AS New_recovered
FROM dd GROUP BY 1, 2
