-- Days back to the county's latest earlier report whose Confirmed was at most half of today's.
WITH c AS (SELECT DISTINCT UID, Date, Confirmed FROM county_daily)
SELECT a.UID, a.Date, a.Confirmed,
       CAST(CASE WHEN a.Confirmed > 0 THEN a.Date - (SELECT MAX(b.Date) FROM c b
             WHERE b.UID = a.UID AND b.Date < a.Date AND 2 * b.Confirmed <= a.Confirmed) END AS INTEGER) AS doubling_days
FROM c a
