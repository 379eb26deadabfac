-- Countries by summed Confirmed with their percent of the world total.
WITH c AS (
  SELECT Country_region AS Country, CAST(SUM(Confirmed) AS BIGINT) AS Confirmed
  FROM daily_country GROUP BY 1
), t AS (SELECT SUM(Confirmed) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY Confirmed DESC NULLS LAST, Country ASC NULLS LAST) AS BIGINT) AS rank,
       Country, Confirmed,
       100.0::DOUBLE * CAST(Confirmed AS DOUBLE) / CAST(NULLIF(t.total, 0) AS DOUBLE) AS share_pct
FROM c, t
