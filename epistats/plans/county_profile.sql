-- Latest report of each county with its population; the ratio is exact integer arithmetic, rounded half up to 9, then 5 places.
WITH latest AS (
  SELECT DISTINCT UID, Province_State, Combined_Key, Confirmed, Deaths
  FROM county_daily c WHERE Date = (SELECT MAX(Date) FROM county_daily d WHERE d.UID = c.UID)
),
r AS (
  SELECT l.*, p.Population,
         (2 * CAST(l.Confirmed AS HUGEINT) * 1000000000 + p.Population) // NULLIF(2 * CAST(p.Population AS HUGEINT), 0) AS nine
  FROM latest l LEFT JOIN county_population p ON p.UID = l.UID
)
SELECT UID, Province_State, Combined_Key, Population,
       CASE WHEN Population > 100000000 THEN 'Large' WHEN Population >= 1000000 THEN 'Medium' ELSE 'Small' END AS Population_Category,
       Confirmed, Deaths, CAST(CAST((nine + 5000) // 10000 AS DECIMAL(26, 0)) * 0.00001 AS DECIMAL(26, 5)) AS Population_COVID_ratio
FROM r
