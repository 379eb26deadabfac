-- Sub-national reports whose Confirmed fell below the area's previous report date's largest Confirmed.
WITH r AS (SELECT DISTINCT Country_region, Province_State, Date, Confirmed FROM daily_country WHERE Province_State IS NOT NULL),
dm AS (SELECT Country_region, Province_State, Date, MAX(Confirmed) AS mc FROM r GROUP BY 1, 2, 3),
pv AS (SELECT *, LAG(Date) OVER w AS prev_date, LAG(mc) OVER w AS prev_confirmed
       FROM dm WINDOW w AS (PARTITION BY Country_region, Province_State ORDER BY Date))
SELECT r.Country_region, r.Province_State, r.Date, r.Confirmed, pv.prev_date, CAST(pv.prev_confirmed AS BIGINT) AS prev_confirmed
FROM r JOIN pv ON r.Country_region = pv.Country_region AND r.Province_State = pv.Province_State AND r.Date = pv.Date
WHERE r.Confirmed < pv.prev_confirmed
