WITH mentions AS (
    SELECT currency, 1 AS tick FROM rates_current
    UNION ALL BY NAME SELECT currency, 1 AS daily FROM rates_daily
    UNION ALL BY NAME SELECT currency, 1 AS forecast FROM rates_predicted
    UNION ALL BY NAME SELECT *, 1 AS listed FROM dim_currency
), codes AS (
    SELECT currency, count(tick) AS n_ticks, count(daily) AS n_daily,
           count(forecast) AS n_forecasts, count(listed) AS n_listed,
           CASE WHEN currency IS NULL THEN 'no_code'
                WHEN n_listed = 0 THEN 'unlisted'
                WHEN n_listed >= 2 THEN 'listed_twice'
                WHEN count(id) + count(is_basic) + count(scale) < 3 THEN 'incomplete'
                WHEN bool_or(is_basic) THEN 'basic'
                WHEN n_ticks = 0 THEN 'no_ticks' ELSE 'ok' END AS status
    FROM mentions
    GROUP BY currency
)
SELECT *, (
    SELECT min(d.currency)
    FROM dim_currency d
    WHERE status = 'unlisted' AND d.currency = translate(
        trim(codes.currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
) AS suggestion
FROM codes
