-- The date of each country's largest daily new cases, earliest on ties.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
cd AS (SELECT Country_region AS Country, Date, SUM(New_cases) AS v FROM dd GROUP BY 1, 2)
SELECT Country, Date AS peak_date, CAST(v AS BIGINT) AS peak_new_cases
FROM (SELECT *, row_number() OVER (PARTITION BY Country ORDER BY v DESC, Date ASC) AS rn FROM cd) t
WHERE rn = 1
