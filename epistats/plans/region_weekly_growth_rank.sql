-- Regions ranked each week by growth of new cases over the week seven days earlier.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
w AS (SELECT CAST(Date - CAST(dayofweek(Date) AS INTEGER) AS DATE) AS Week_date, WHO_Region,
             CAST(SUM(New_cases) AS BIGINT) AS new_cases
      FROM dd GROUP BY 1, 2),
p AS (SELECT a.Week_date, a.WHO_Region, a.new_cases, b.new_cases AS prev_new_cases,
             CASE WHEN b.new_cases > 0 THEN 100.0::DOUBLE * CAST(a.new_cases - b.new_cases AS DOUBLE) / CAST(b.new_cases AS DOUBLE) END AS growth_pct
      FROM w a LEFT JOIN w b ON a.WHO_Region IS NOT DISTINCT FROM b.WHO_Region AND b.Week_date = a.Week_date - 7)
SELECT Week_date, WHO_Region, new_cases, prev_new_cases, growth_pct,
       CAST(row_number() OVER (PARTITION BY Week_date ORDER BY growth_pct DESC NULLS LAST, WHO_Region ASC NULLS LAST) AS BIGINT) AS rn
FROM p
