-- Five counties per state with the largest rise in Confirmed over the last 14 days of data.
WITH c AS (SELECT DISTINCT * FROM county_daily),
d AS (SELECT MAX(Date) AS D FROM c),
latest AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY UID ORDER BY Date DESC) AS rn FROM c) t WHERE rn = 1),
old AS (SELECT UID, Confirmed AS then_c FROM (
          SELECT c.*, row_number() OVER (PARTITION BY UID ORDER BY Date DESC) AS rn FROM c, d WHERE c.Date <= d.D - 14) t
        WHERE rn = 1),
s AS (SELECT l.Province_State, l.UID, l.Combined_Key, l.Confirmed - COALESCE(o.then_c, 0) AS new_14d
      FROM latest l LEFT JOIN old o ON l.UID = o.UID)
SELECT Province_State, rank, UID, Combined_Key, new_14d FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Province_State ORDER BY new_14d DESC, UID ASC) AS BIGINT) AS rank FROM s) t
WHERE rank <= 5
