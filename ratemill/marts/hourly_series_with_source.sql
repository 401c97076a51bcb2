WITH closes AS (
    SELECT *, date_trunc('day', date_hour) AS day FROM ${hourly_close} WHERE date_hour IS NOT NULL
), grid AS (
    SELECT DISTINCT currency, day, day + to_hours(unnest(range(24))) AS date_hour FROM closes
)
SELECT g.date_hour, g.currency, c.rate,
       CASE WHEN c.date_hour = g.date_hour THEN 'tick'
            WHEN c.date_hour < g.date_hour THEN 'forward' ELSE 'backward' END AS source
FROM grid g JOIN closes c ON c.currency IS NOT DISTINCT FROM g.currency AND c.day = g.day
QUALIFY row_number() OVER (
    PARTITION BY g.currency, g.date_hour
    ORDER BY c.date_hour > g.date_hour, abs(epoch(c.date_hour) - epoch(g.date_hour))
) = 1
UNION ALL
SELECT date + to_hours(unnest(range(24))), currency, rate, 'daily'
FROM rates_daily d
WHERE date IS NOT NULL
  AND NOT EXISTS (FROM closes WHERE day = d.date)
  AND NOT EXISTS (FROM rates_current WHERE datetime IS NULL)
