WITH ticks AS (FROM ${distinct_ticks} WHERE currency IN ${traded_codes}),
grid AS (
    SELECT currency, unnest(generate_series(
        date_trunc('hour', min(datetime)), TIMESTAMP '2024-03-31 12:30', INTERVAL 1 HOUR
    )) AS date_hour
    FROM ticks
    GROUP BY currency
)
SELECT g.currency, date_hour, rate, datetime AS tick_time,
       date_sub('second', datetime, date_hour) AS age_seconds
FROM grid g ASOF JOIN ticks t ON g.currency = t.currency AND date_hour >= datetime
