-- Seven-day trailing sum and mean of new cases per country over a full calendar.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
cd AS (SELECT Country_region AS Country, Date, SUM(New_cases) AS v FROM dd GROUP BY 1, 2),
span AS (SELECT Country, MIN(Date) AS lo, MAX(Date) AS hi FROM cd GROUP BY 1),
cal AS (SELECT Country, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS Date FROM span),
f AS (SELECT cal.Country, cal.Date, COALESCE(cd.v, 0) AS new_cases FROM cal LEFT JOIN cd ON cal.Country = cd.Country AND cal.Date = cd.Date)
SELECT a.Country, a.Date, CAST(a.new_cases AS BIGINT) AS new_cases,
       CAST(SUM(b.new_cases) AS BIGINT) AS new_cases_7d,
       CAST(SUM(b.new_cases) AS DOUBLE) / 7.0 AS avg_7d
FROM f a JOIN f b ON a.Country = b.Country AND b.Date BETWEEN a.Date - 6 AND a.Date
GROUP BY a.Country, a.Date, a.new_cases
