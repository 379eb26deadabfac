-- Share of each state's latest confirmed total in unassigned or out-of-state areas.
WITH c AS (SELECT DISTINCT * FROM county_daily),
latest AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY UID ORDER BY Date DESC) AS rn FROM c) t WHERE rn = 1),
g AS (SELECT Province_State, CAST(SUM(Confirmed) AS BIGINT) AS total_confirmed,
             CAST(SUM(CASE WHEN Admin2 = 'Unassigned' OR starts_with(Admin2, 'Out of ') THEN Confirmed ELSE 0 END) AS BIGINT) AS unassigned_confirmed
      FROM latest GROUP BY 1)
SELECT Province_State, total_confirmed, unassigned_confirmed,
       CASE WHEN total_confirmed <> 0 THEN CAST(unassigned_confirmed AS DOUBLE) / CAST(total_confirmed AS DOUBLE) END AS share
FROM g
