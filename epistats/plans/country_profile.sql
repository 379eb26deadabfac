-- Country profile: snapshot measures summed per region, country and continent,
-- with the population band and cases per head (exact integer rounding:
-- half away from zero to 9 places, then to 5).
WITH profile AS (
  SELECT WHO_Region, Country, Continent, Population,
         CASE WHEN Population > 100000000 THEN 'Large'
              WHEN Population >= 1000000 THEN 'Medium'
              ELSE 'Small' END AS Population_Category,
         TotalCases, NewCases, TotalDeaths, NewDeaths, TotalRecovered, NewRecovered, ActiveCases,
         CAST(CAST(sign(TotalCases) * (((2 * abs(CAST(TotalCases AS HUGEINT)) * 1000000000 + Population)
              // (2 * NULLIF(Population, 0)) + 5000) // 10000) AS DECIMAL(26,0)) * 0.00001 AS DECIMAL(26,5)) AS Population_COVID_ratio
  FROM (
    SELECT WHO_Region, Country_region AS Country, Continent,
           CAST(SUM(Population) AS BIGINT) AS Population,
           CAST(SUM(TotalCases) AS BIGINT) AS TotalCases,
           CAST(SUM(NewCases) AS BIGINT) AS NewCases,
           CAST(SUM(TotalDeaths) AS BIGINT) AS TotalDeaths,
           CAST(SUM(NewDeaths) AS BIGINT) AS NewDeaths,
           CAST(SUM(TotalRecovered) AS BIGINT) AS TotalRecovered,
           CAST(SUM(NewRecovered) AS BIGINT) AS NewRecovered,
           CAST(SUM(ActiveCases) AS BIGINT) AS ActiveCases
    FROM country_snapshot
    GROUP BY 1, 2, 3
  ) g
)
SELECT * FROM profile
