WITH cells AS (
    SELECT 'rates_current' AS table_name, currency, to_json(t) AS fields FROM rates_current t
    UNION ALL SELECT 'rates_daily', currency, to_json(t) FROM rates_daily t
    UNION ALL SELECT 'rates_predicted', currency, to_json(t) FROM rates_predicted t
    UNION ALL SELECT 'dim_currency', currency, to_json(t) FROM dim_currency t
), declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES ('rates_current', ['datetime', 'currency', 'rate', 'datetime_hour']),
                 ('rates_daily', ['date', 'currency', 'rate']),
                 ('rates_predicted', ['datetime', 'currency', 'rate', 'datetime_hour']),
                 ('dim_currency', ['id', 'currency', 'is_basic', 'scale'])) t(table_name, names)
)
SELECT table_name, column_name, count(fields) AS n_rows,
       count(fields) - count(fields ->> column_name) AS n_null,
       count(DISTINCT fields ->> column_name) AS n_distinct
FROM declared LEFT JOIN (FROM cells WHERE coalesce(length(currency), 0) <= 3) USING (table_name)
GROUP BY ALL
