WITH deal_hours AS (
    SELECT c.date_hour, c.currency AS tick_code, f.target_hour, d.currency,
           d.currency || ' (' || coalesce(left(CAST(d.scale AS VARCHAR), 3), '') || ')'
               AS currency_name,
           c.rate AS rate_fact, f.rate AS rate_future,
           CAST(coalesce(sign(f.rate - c.rate), 0) AS BIGINT) * 1000000 AS position
    FROM ${hourly_close} c
    LEFT JOIN ${forecasts_in_force} f ON f.currency = c.currency AND f.made_hour = c.date_hour
    LEFT JOIN dim_currency d ON d.currency = c.currency AND NOT d.is_basic
), chained AS (
    SELECT *, lag(h) OVER (
        PARTITION BY currency_name
        ORDER BY date_hour NULLS LAST, tick_code NULLS LAST, target_hour NULLS LAST
    ) AS earlier
    FROM deal_hours h
)
SELECT * EXCLUDE (earlier),
       CASE WHEN date_diff('hour', earlier.date_hour, date_hour) % 24 = 1 THEN earlier END AS prev
FROM chained
