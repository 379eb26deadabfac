-- First date with a case, and first date the country's daily total reached 100.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
cd AS (SELECT Country_region AS Country, Date, SUM(Confirmed) AS t, MAX(Confirmed) AS m FROM dd GROUP BY 1, 2)
SELECT Country,
       MIN(Date) FILTER (WHERE m > 0) AS first_case_date,
       MIN(Date) FILTER (WHERE t >= 100) AS first_date_100
FROM cd GROUP BY 1
HAVING MIN(Date) FILTER (WHERE m > 0) IS NOT NULL
