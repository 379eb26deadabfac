-- Weekly new cases per country and percent change from the week seven days earlier.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
w AS (SELECT Country_region AS Country, CAST(Date - CAST(dayofweek(Date) AS INTEGER) AS DATE) AS Week_date,
             CAST(SUM(New_cases) AS BIGINT) AS new_cases
      FROM dd GROUP BY 1, 2)
SELECT a.Country, a.Week_date, a.new_cases, b.new_cases AS prev_new_cases,
       CASE WHEN b.new_cases <> 0 THEN 100.0::DOUBLE * CAST(a.new_cases - b.new_cases AS DOUBLE) / CAST(b.new_cases AS DOUBLE) END AS pct_change
FROM w a LEFT JOIN w b ON a.Country = b.Country AND b.Week_date = a.Week_date - 7
