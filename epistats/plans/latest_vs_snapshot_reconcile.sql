-- Confirmed totals per trimmed country name: latest-summary extract vs. snapshot.
WITH a AS (SELECT regexp_replace(Country_Region, '^\s+|\s+$', '', 'g') AS Country, SUM(Confirmed) AS l
           FROM country_latest GROUP BY 1),
b AS (SELECT regexp_replace(Country_region, '^\s+|\s+$', '', 'g') AS Country, SUM(TotalCases) AS s
      FROM country_snapshot GROUP BY 1)
SELECT COALESCE(a.Country, b.Country) AS Country, CAST(a.l AS BIGINT) AS latest_confirmed,
       CAST(b.s AS BIGINT) AS snapshot_cases, CAST(a.l - b.s AS BIGINT) AS difference
FROM a FULL OUTER JOIN b ON a.Country = b.Country
