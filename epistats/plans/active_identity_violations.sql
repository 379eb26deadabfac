-- Distinct rows where Active differs from Confirmed - Deaths - Recovered.
SELECT DISTINCT *, Active - (Confirmed - Deaths - Recovered) AS difference
FROM daily_country
WHERE Confirmed IS NOT NULL AND Deaths IS NOT NULL AND Recovered IS NOT NULL AND Active IS NOT NULL
  AND Active <> Confirmed - Deaths - Recovered
