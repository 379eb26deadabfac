-- Share of calendar days each sub-national area reported between its first and last report.
SELECT Country_region, Province_State, MIN(Date) AS first_date, MAX(Date) AS last_date,
       CAST(MAX(Date) - MIN(Date) + 1 AS BIGINT) AS calendar_days,
       CAST(COUNT(DISTINCT Date) AS BIGINT) AS reported_days,
       CAST(COUNT(DISTINCT Date) AS DOUBLE) / CAST(MAX(Date) - MIN(Date) + 1 AS DOUBLE) AS completeness
FROM daily_country WHERE Province_State IS NOT NULL
GROUP BY 1, 2
