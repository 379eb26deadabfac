-- Days back to the latest earlier date whose total was at most half of today's.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
cd AS (SELECT Country_region AS Country, Date, SUM(Confirmed) AS T FROM dd GROUP BY 1, 2)
SELECT a.Country, a.Date, CAST(a.T AS BIGINT) AS Confirmed,
       CAST(CASE WHEN a.T > 0 THEN a.Date - (SELECT MAX(b.Date) FROM cd b
             WHERE b.Country = a.Country AND b.Date < a.Date AND 2 * b.T <= a.T) END AS INTEGER) AS doubling_days
FROM cd a
