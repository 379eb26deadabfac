-- Country totals per date indexed by days since the total first reached 100.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
cd AS (SELECT Country_region AS Country, Date, SUM(Confirmed) AS t FROM dd GROUP BY 1, 2),
z AS (SELECT Country, MIN(Date) AS d0 FROM cd WHERE t >= 100 GROUP BY 1)
SELECT cd.Country, cd.Date, CAST(cd.Date - z.d0 AS INTEGER) AS day_index, CAST(cd.t AS BIGINT) AS Confirmed
FROM cd JOIN z ON cd.Country = z.Country
WHERE cd.Date >= z.d0
