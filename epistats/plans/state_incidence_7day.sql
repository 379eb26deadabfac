-- New cases of the last seven days per 100,000 residents, by state and report day.
WITH days AS (SELECT DISTINCT UID, Date, Province_State, Confirmed FROM county_daily),
n AS (SELECT *, Confirmed - COALESCE(LAG(Confirmed) OVER (PARTITION BY UID ORDER BY Date), 0) AS new FROM days),
s AS (SELECT Province_State, Date, SUM(new) AS new FROM n GROUP BY ALL),
p AS (SELECT Province_State, SUM(Population) AS Population FROM county_population GROUP BY ALL),
w AS (
  SELECT a.Province_State, a.Date, CAST(SUM(b.new) AS BIGINT) AS new_cases_7d
  FROM s a JOIN s b ON b.Province_State = a.Province_State AND b.Date BETWEEN a.Date - 6 AND a.Date
  GROUP BY ALL
)
SELECT w.Province_State, w.Date, new_cases_7d, CAST(p.Population AS BIGINT) AS Population,
       CAST(100000 * new_cases_7d AS DOUBLE) / CAST(NULLIF(p.Population, 0) AS DOUBLE) AS incidence_7d
FROM w LEFT JOIN p ON p.Province_State = w.Province_State
