-- Running totals per state and day from one row per county and day.
WITH c AS (SELECT DISTINCT * FROM county_daily)
SELECT Province_State, Date, CAST(COUNT(DISTINCT UID) AS BIGINT) AS counties,
       CAST(SUM(Confirmed) AS BIGINT) AS Confirmed, CAST(SUM(Deaths) AS BIGINT) AS Deaths
FROM c GROUP BY 1, 2
