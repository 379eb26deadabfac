SELECT UID, Date, count(*) AS rows
FROM county_daily
WHERE UID IS NOT NULL AND Date IS NOT NULL
GROUP BY UID, Date
HAVING count(*) > 1
