-- Death ratio per country from each area's latest distinct rows.
WITH dd AS (SELECT DISTINCT * FROM daily_country),
l AS (SELECT *, MAX(Date) OVER (PARTITION BY Country_region, Province_State) AS mx FROM dd),
g AS (SELECT Country_region AS Country, CAST(SUM(Confirmed) AS BIGINT) AS Confirmed, CAST(SUM(Deaths) AS BIGINT) AS Deaths
      FROM l WHERE Date = mx GROUP BY 1)
SELECT Country, Confirmed, Deaths,
       CASE WHEN Deaths IS NOT NULL AND Confirmed > 0
            THEN 100.0::DOUBLE * CAST(Deaths AS DOUBLE) / CAST(Confirmed AS DOUBLE) END AS death_ratio_pct
FROM g
