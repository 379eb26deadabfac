-- New deaths over new cases per region and month, in percent.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
g AS (SELECT CAST(date_trunc('month', Date) AS DATE) AS Month_date, WHO_Region,
             CAST(SUM(New_cases) AS BIGINT) AS new_cases, CAST(SUM(New_deaths) AS BIGINT) AS new_deaths
      FROM dd GROUP BY 1, 2)
SELECT Month_date, WHO_Region, new_cases, new_deaths,
       CASE WHEN new_deaths IS NOT NULL AND new_cases > 0
            THEN 100.0::DOUBLE * CAST(new_deaths AS DOUBLE) / CAST(new_cases AS DOUBLE) END AS cfr_pct
FROM g
