WITH RECURSIVE days AS (
  SELECT UID, Date, Confirmed - coalesce(lag(Confirmed) OVER (PARTITION BY UID ORDER BY Date), 0) AS new_cases
  FROM (SELECT DISTINCT UID, Date, Confirmed FROM county_daily)
),
hot AS MATERIALIZED (
  SELECT Week_date, UID, new_cases, radians(Lat) AS lat, radians(Long_) AS lon
  FROM (SELECT Date - CAST(dayofweek(Date) AS INTEGER) AS Week_date, UID, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM days GROUP BY 1, 2)
  JOIN county_population USING (UID)
  JOIN (SELECT UID, arg_max(Lat, Date) AS Lat, arg_max(Long_, Date) AS Long_ FROM county_daily GROUP BY UID) USING (UID)
  WHERE Population > 0 AND new_cases * 100000 >= 100 * Population
),
links AS MATERIALIZED (
  SELECT a.Week_date, a.UID AS a, b.UID AS b FROM hot a JOIN hot b ON a.Week_date = b.Week_date
  WHERE 2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) <= 50
),
reached AS (SELECT Week_date, a, b FROM links UNION SELECT r.Week_date, r.a, l.b FROM reached r JOIN links l ON r.Week_date = l.Week_date AND r.b = l.a),
grouped AS (SELECT Week_date, a AS UID, min(b) AS group_id FROM reached GROUP BY 1, 2)
SELECT Week_date, UID, new_cases, group_id, count(*) OVER same AS counties, CAST(sum(new_cases) OVER same AS BIGINT) AS group_cases
FROM hot JOIN grouped USING (Week_date, UID)
WINDOW same AS (PARTITION BY Week_date, group_id)
