-- Monthly ranking at the daily-ratio grain: each daily row's cases-per-head
-- value (its own Confirmed over the profile population) is a grouping key.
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
),
joined AS (
  SELECT d.*, p.Population AS New_Population, p.Population_Category,
         CAST(CAST(sign(d.Confirmed) * (((2 * abs(CAST(d.Confirmed AS HUGEINT)) * 1000000000 + p.Population)
              // (2 * NULLIF(p.Population, 0)) + 5000) // 10000) AS DECIMAL(26,0)) * 0.00001 AS DECIMAL(26,5)) AS day_ratio
  FROM daily_country d JOIN profile p ON d.Country_region = p.Country
),
m AS (
  SELECT CAST(date_trunc('month', Date) AS DATE) AS Month_date,
         Country_region AS Country, WHO_Region, Population_Category, New_Population,
         day_ratio AS Population_COVID_ratio,
         CAST(SUM(Confirmed) AS BIGINT) AS Confirmed,
         CAST(SUM(Deaths) AS BIGINT) AS Deaths,
         CAST(SUM(Recovered) AS BIGINT) AS Recovered,
         CAST(SUM(Active) AS BIGINT) AS Active,
         CAST(SUM(New_cases) AS BIGINT) AS New_cases,
         CAST(SUM(New_deaths) AS BIGINT) AS New_deaths,
         CAST(SUM(New_recovered) AS BIGINT) AS New_recovered
  FROM joined
  GROUP BY 1, 2, 3, 4, 5, 6
),
ranked AS (
  SELECT CAST(row_number() OVER (PARTITION BY Month_date ORDER BY Confirmed DESC NULLS LAST,
              Country ASC NULLS LAST, WHO_Region ASC NULLS LAST, New_Population ASC NULLS LAST,
              Population_COVID_ratio ASC NULLS LAST) AS BIGINT) AS rn,
         Month_date, Country, WHO_Region, Population_Category, New_Population, Population_COVID_ratio,
         Confirmed, Deaths, Recovered, Active, New_cases, New_deaths, New_recovered
  FROM m
)
SELECT * FROM ranked
