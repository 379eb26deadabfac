-- Snapshot rows whose population is NULL.
SELECT * FROM country_snapshot WHERE Population IS NULL
