-- Rows that occur two or more times, with their number of copies.
SELECT Date, Country_region, Province_State, Confirmed, Deaths, Recovered, Active,
       New_cases, New_deaths, New_recovered, WHO_Region, CAST(COUNT(*) AS BIGINT) AS copies
FROM daily_country
GROUP BY ALL
HAVING COUNT(*) >= 2
