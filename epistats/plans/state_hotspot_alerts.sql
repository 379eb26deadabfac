-- State-days whose last-7-day new cases are at least 50 and at least twice the 7 days before.
WITH c AS (SELECT DISTINCT * FROM county_daily),
n AS (SELECT Province_State, Date, Confirmed - COALESCE(LAG(Confirmed) OVER (PARTITION BY UID ORDER BY Date), 0) AS nc FROM c),
s AS (SELECT Province_State, Date, SUM(nc) AS v FROM n GROUP BY 1, 2),
w AS (SELECT a.Province_State, a.Date,
             CAST(SUM(b.v) FILTER (WHERE b.Date BETWEEN a.Date - 6 AND a.Date) AS BIGINT) AS new_7d,
             CAST(COALESCE(SUM(b.v) FILTER (WHERE b.Date BETWEEN a.Date - 13 AND a.Date - 7), 0) AS BIGINT) AS prev_7d
      FROM s a JOIN s b ON a.Province_State = b.Province_State AND b.Date BETWEEN a.Date - 13 AND a.Date
      GROUP BY 1, 2)
SELECT Province_State, Date, new_7d, prev_7d FROM w WHERE new_7d >= 50 AND new_7d >= 2 * prev_7d
