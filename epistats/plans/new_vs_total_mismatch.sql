-- Sub-national reports whose New_cases differ from Confirmed minus the previous report's largest Confirmed.
WITH r AS (SELECT DISTINCT Country_region, Province_State, Date, Confirmed, New_cases FROM daily_country WHERE Province_State IS NOT NULL),
dm AS (SELECT Country_region, Province_State, Date, MAX(Confirmed) AS mc FROM r GROUP BY 1, 2, 3),
pv AS (SELECT *, LAG(Date) OVER w AS prev_date, COALESCE(LAG(mc) OVER w, 0) AS prev_confirmed
       FROM dm WINDOW w AS (PARTITION BY Country_region, Province_State ORDER BY Date))
SELECT r.Country_region, r.Province_State, r.Date, r.Confirmed, r.New_cases,
       CAST(pv.prev_confirmed AS BIGINT) AS prev_confirmed, CAST(r.Date - pv.prev_date AS INTEGER) AS gap_days
FROM r JOIN pv ON r.Country_region = pv.Country_region AND r.Province_State = pv.Province_State AND r.Date = pv.Date
WHERE r.New_cases <> r.Confirmed - pv.prev_confirmed
