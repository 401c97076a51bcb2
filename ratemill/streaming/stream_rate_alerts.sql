SELECT t.currency, date_trunc('hour', datetime) AS date_hour,
       if(t.rate > d.rate, 'up', 'down') AS motion, d.rate AS reference_rate,
       min(datetime) AS first_time, arg_max(t.rate, abs(t.rate - d.rate)) AS extreme_rate,
       count(*) AS n_ticks
FROM ${priced_ticks} t
JOIN ${daily_rates} d ON d.currency = t.currency AND rate_day = CAST(datetime AS DATE) - 1
WHERE t.rate NOT BETWEEN 0.98 * d.rate AND 1.02 * d.rate
GROUP BY ALL
