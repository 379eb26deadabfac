-- Each county's totals lowered to the smallest one reported on that date or later, and their daily change.
WITH c AS (SELECT DISTINCT UID, Date, Confirmed, Deaths FROM county_daily),
r AS (
  SELECT a.UID, a.Date,
         MIN(a.Confirmed) OVER later AS Confirmed, MIN(a.Deaths) OVER later AS Deaths
  FROM c a WINDOW later AS (PARTITION BY a.UID ORDER BY a.Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT UID, Date, Confirmed, Deaths,
       Confirmed - COALESCE(LAG(Confirmed) OVER w, 0) AS new_confirmed,
       Deaths - COALESCE(LAG(Deaths) OVER w, 0) AS new_deaths
FROM r WINDOW w AS (PARTITION BY UID ORDER BY Date)
