-- Global extract vs. the sum of distinct daily country rows per date.
WITH w AS (SELECT DISTINCT * FROM world_daily),
c AS (SELECT Date, SUM(Confirmed) AS s FROM (SELECT DISTINCT * FROM daily_country) t GROUP BY 1)
SELECT w.Date, w.Confirmed AS world_confirmed, CAST(c.s AS BIGINT) AS country_confirmed,
       CAST(w.Confirmed - c.s AS BIGINT) AS difference
FROM w LEFT JOIN c ON w.Date = c.Date
