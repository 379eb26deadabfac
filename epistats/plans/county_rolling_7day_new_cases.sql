-- Seven-day trailing new cases per county over a full calendar of its report span.
WITH c AS (SELECT DISTINCT UID, Date, Confirmed FROM county_daily),
n AS (SELECT UID, Date, Confirmed - COALESCE(LAG(Confirmed) OVER (PARTITION BY UID ORDER BY Date), 0) AS nc FROM c),
span AS (SELECT UID, MIN(Date) AS lo, MAX(Date) AS hi FROM n GROUP BY 1),
cal AS (SELECT UID, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS Date FROM span),
f AS (SELECT cal.UID, cal.Date, COALESCE(n.nc, 0) AS v FROM cal LEFT JOIN n ON cal.UID = n.UID AND cal.Date = n.Date)
SELECT a.UID, a.Date, CAST(a.v AS BIGINT) AS new_confirmed, CAST(SUM(b.v) AS BIGINT) AS new_confirmed_7d,
       CAST(SUM(b.v) AS DOUBLE) / 7.0 AS avg_7d
FROM f a JOIN f b ON a.UID = b.UID AND b.Date BETWEEN a.Date - 6 AND a.Date
GROUP BY a.UID, a.Date, a.v
