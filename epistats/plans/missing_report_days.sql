-- Calendar days between an area's first and last report with no report.
WITH a AS (SELECT Country_region, Province_State, MIN(Date) AS lo, MAX(Date) AS hi
           FROM daily_country WHERE Province_State IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT Country_region, Province_State,
               CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS Date
        FROM a)
SELECT * FROM cal
EXCEPT
SELECT Country_region, Province_State, Date FROM daily_country WHERE Province_State IS NOT NULL
