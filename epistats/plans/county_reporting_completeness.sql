-- Reported days over calendar days per county, first to last report.
SELECT UID, MIN(Date) AS first_date, MAX(Date) AS last_date,
       CAST(MAX(Date) - MIN(Date) + 1 AS BIGINT) AS calendar_days,
       CAST(COUNT(DISTINCT Date) AS BIGINT) AS reported_days,
       CAST(COUNT(DISTINCT Date) AS DOUBLE) / CAST(MAX(Date) - MIN(Date) + 1 AS DOUBLE) AS completeness
FROM county_daily GROUP BY 1
