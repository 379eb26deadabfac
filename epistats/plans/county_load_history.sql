WITH loads AS (
  SELECT Date - CAST(dayofweek(Date) AS INTEGER) AS load, UID, max_by(Confirmed, Date) AS Confirmed, max_by(Deaths, Date) AS Deaths
  FROM county_daily GROUP BY 1, 2
),
numbered AS (SELECT load, row_number() OVER (ORDER BY load) AS n, lead(load) OVER (ORDER BY load) AS next FROM (SELECT DISTINCT load FROM loads)),
-- within a run of equal values over successive loads, the load's number less the row's number stays the same
runs AS (SELECT *, n - row_number() OVER (PARTITION BY UID, Confirmed, Deaths ORDER BY n) AS run FROM loads JOIN numbered USING (load))
SELECT UID, min(load) AS valid_from, arg_max_null(next, n) AS valid_to, Confirmed, Deaths
FROM runs GROUP BY UID, Confirmed, Deaths, run
