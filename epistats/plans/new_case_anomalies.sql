-- Days whose new cases exceed the median of the 28 earlier days by 5 MADs (MAD at least 1).
WITH dd AS (SELECT DISTINCT * FROM daily_country),
cd AS (SELECT Country_region AS Country, Date, SUM(New_cases) AS v FROM dd GROUP BY 1, 2),
span AS (SELECT Country, MIN(Date) AS lo, MAX(Date) AS hi FROM cd GROUP BY 1),
cal AS (SELECT Country, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS Date FROM span),
f AS (SELECT cal.Country, cal.Date, COALESCE(cd.v, 0) AS v,
             row_number() OVER (PARTITION BY cal.Country ORDER BY cal.Date) AS idx
      FROM cal LEFT JOIN cd ON cal.Country = cd.Country AND cal.Date = cd.Date),
pairs AS (SELECT a.Country, a.Date, a.v AS cur, b.v AS prev
          FROM f a JOIN f b ON a.Country = b.Country AND b.Date BETWEEN a.Date - 28 AND a.Date - 1
          WHERE a.idx > 28),
m AS (SELECT Country, Date, cur, median(CAST(prev AS DOUBLE)) AS m FROM pairs GROUP BY 1, 2, 3),
mad AS (SELECT p.Country, p.Date, p.cur, m.m, median(abs(CAST(p.prev AS DOUBLE) - m.m)) AS mad
        FROM pairs p JOIN m ON p.Country = m.Country AND p.Date = m.Date
        GROUP BY 1, 2, 3, 4)
SELECT Country, Date, CAST(cur AS BIGINT) AS new_cases, CAST(m AS DOUBLE) AS baseline_median, CAST(mad AS DOUBLE) AS mad
FROM mad
WHERE cur > m + 5 * greatest(mad, 1.0)
