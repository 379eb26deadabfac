-- Latest county totals summed on a one-degree latitude/longitude grid.
WITH c AS (SELECT DISTINCT * FROM county_daily),
latest AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY UID ORDER BY Date DESC) AS rn FROM c) t WHERE rn = 1)
SELECT CAST(floor(Lat) AS INTEGER) AS cell_lat, CAST(floor(Long_) AS INTEGER) AS cell_lon,
       CAST(COUNT(*) AS BIGINT) AS counties, CAST(SUM(Confirmed) AS BIGINT) AS Confirmed, CAST(SUM(Deaths) AS BIGINT) AS Deaths
FROM latest WHERE NOT (Lat = 0 AND Long_ = 0)
GROUP BY 1, 2
