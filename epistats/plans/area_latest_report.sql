-- Distinct rows dated on their area's latest date.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
l AS (SELECT *, MAX(Date) OVER (PARTITION BY Country_region, Province_State) AS mx FROM dd)
SELECT Date, Country_region, Province_State, Confirmed, Deaths, Recovered, Active,
       New_cases, New_deaths, New_recovered, WHO_Region
FROM l WHERE Date = mx
