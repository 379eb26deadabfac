-- World sums of Confirmed and Deaths per report date.
SELECT Date, CAST(SUM(Confirmed) AS BIGINT) AS Confirmed, CAST(SUM(Deaths) AS BIGINT) AS Deaths
FROM daily_country GROUP BY 1
