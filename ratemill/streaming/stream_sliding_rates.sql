WITH windowed AS (
    SELECT currency, rate,
           time_bucket(INTERVAL 15 MINUTES, datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM ${priced_ticks}
)
SELECT currency, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_ticks,
       min(rate) AS low_rate, max(rate) AS high_rate, avg(rate) AS mean_rate
FROM windowed
GROUP BY ALL
