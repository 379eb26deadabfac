-- States ranked by new cases within each Sunday-start week.
WITH c AS (SELECT DISTINCT * FROM county_daily),
n AS (SELECT *, Confirmed - COALESCE(LAG(Confirmed) OVER w, 0) AS nc, Deaths - COALESCE(LAG(Deaths) OVER w, 0) AS nd
      FROM c WINDOW w AS (PARTITION BY UID ORDER BY Date)),
s AS (SELECT CAST(Date - CAST(dayofweek(Date) AS INTEGER) AS DATE) AS Week_date, Province_State,
             CAST(SUM(nc) AS BIGINT) AS new_confirmed, CAST(SUM(nd) AS BIGINT) AS new_deaths
      FROM n GROUP BY 1, 2)
SELECT Week_date, Province_State, new_confirmed, new_deaths,
       CAST(row_number() OVER (PARTITION BY Week_date ORDER BY new_confirmed DESC, Province_State ASC) AS BIGINT) AS rn
FROM s
