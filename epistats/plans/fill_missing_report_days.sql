-- Sub-national series completed to one row per calendar day, carrying the latest earlier report.
WITH r AS (SELECT DISTINCT * FROM daily_country WHERE Province_State IS NOT NULL),
best AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY Country_region, Province_State, Date
             ORDER BY Confirmed DESC NULLS LAST, Deaths DESC NULLS LAST, Recovered DESC NULLS LAST,
                      Active DESC NULLS LAST, WHO_Region DESC NULLS LAST) AS rn
           FROM r) t WHERE rn = 1),
a AS (SELECT Country_region, Province_State, MIN(Date) AS lo, MAX(Date) AS hi FROM r GROUP BY 1, 2),
cal AS (SELECT Country_region, Province_State,
               CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS Date
        FROM a),
missing AS (SELECT * FROM cal EXCEPT SELECT Country_region, Province_State, Date FROM r)
SELECT m.Date, m.Country_region, m.Province_State, b.Confirmed, b.Deaths, b.Recovered, b.Active,
       CAST(0 AS BIGINT) AS New_cases, CAST(0 AS BIGINT) AS New_deaths, CAST(0 AS BIGINT) AS New_recovered,
       b.WHO_Region, true AS filled
FROM missing m ASOF JOIN best b
  ON m.Country_region = b.Country_region AND m.Province_State = b.Province_State AND m.Date > b.Date
UNION ALL
SELECT Date, Country_region, Province_State, Confirmed, Deaths, Recovered, Active,
       New_cases, New_deaths, New_recovered, WHO_Region, false AS filled
FROM r
