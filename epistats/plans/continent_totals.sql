-- Continents by total cases, fewest first.
SELECT row_number() OVER (ORDER BY sum(TotalCases) NULLS LAST, Continent) AS rank, Continent, CAST(sum(TotalCases) AS BIGINT) AS TotalCases
FROM country_snapshot WHERE Continent IS NOT NULL GROUP BY Continent
