-- Counties ranked within their state by new cases of each Sunday-start week.
WITH c AS (SELECT DISTINCT * FROM county_daily),
n AS (SELECT *, Confirmed - COALESCE(LAG(Confirmed) OVER (PARTITION BY UID ORDER BY Date), 0) AS nc FROM c),
w AS (SELECT CAST(Date - CAST(dayofweek(Date) AS INTEGER) AS DATE) AS Week_date, Province_State, UID,
             CAST(SUM(nc) AS BIGINT) AS new_confirmed
      FROM n GROUP BY 1, 2, 3)
SELECT Week_date, Province_State, UID, new_confirmed,
       CAST(row_number() OVER (PARTITION BY Week_date, Province_State ORDER BY new_confirmed DESC, UID ASC) AS BIGINT) AS rn
FROM w
