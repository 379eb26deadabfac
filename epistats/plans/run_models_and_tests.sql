-- Column tests of the starter models: the NULL row fails not_null once.
SELECT * FROM (VALUES ('starter_first', 'id', 'unique', CAST(0 AS BIGINT)),
                      ('starter_first', 'id', 'not_null', CAST(1 AS BIGINT)),
                      ('starter_second', 'id', 'unique', CAST(0 AS BIGINT)),
                      ('starter_second', 'id', 'not_null', CAST(0 AS BIGINT))) t(model, "column", test, failures)
