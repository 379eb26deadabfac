-- Summed deaths over summed confirmed cases, times 100.
WITH s AS (
  SELECT CAST(SUM(Deaths) AS BIGINT) AS Deaths, CAST(SUM(Confirmed) AS BIGINT) AS Confirmed
  FROM daily_country
)
SELECT Deaths, Confirmed,
       CASE WHEN Confirmed <> 0 THEN 100.0::DOUBLE * CAST(Deaths AS DOUBLE) / CAST(Confirmed AS DOUBLE) END
         AS death_ratio_pct
FROM s
