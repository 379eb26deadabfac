-- Daily new cases and deaths per county from its running totals.
WITH c AS (SELECT DISTINCT UID, Date, Confirmed, Deaths FROM county_daily)
SELECT UID, Date, Confirmed, Deaths,
       Confirmed - COALESCE(LAG(Confirmed) OVER w, 0) AS new_confirmed,
       Deaths - COALESCE(LAG(Deaths) OVER w, 0) AS new_deaths
FROM c WINDOW w AS (PARTITION BY UID ORDER BY Date)
