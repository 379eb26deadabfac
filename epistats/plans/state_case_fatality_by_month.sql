-- New deaths over new cases per state and month from the counties' running totals.
WITH c AS (SELECT DISTINCT * FROM county_daily),
n AS (SELECT *, Confirmed - COALESCE(LAG(Confirmed) OVER w, 0) AS nc, Deaths - COALESCE(LAG(Deaths) OVER w, 0) AS nd
      FROM c WINDOW w AS (PARTITION BY UID ORDER BY Date)),
g AS (SELECT Province_State, CAST(date_trunc('month', Date) AS DATE) AS Month_date,
             CAST(SUM(nc) AS BIGINT) AS new_confirmed, CAST(SUM(nd) AS BIGINT) AS new_deaths
      FROM n GROUP BY 1, 2)
SELECT Province_State, Month_date, new_confirmed, new_deaths,
       CASE WHEN new_confirmed > 0 THEN 100.0::DOUBLE * CAST(new_deaths AS DOUBLE) / CAST(new_confirmed AS DOUBLE) END AS cfr_pct
FROM g
