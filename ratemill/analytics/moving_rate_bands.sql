SELECT currency, date_hour, rate, CAST(count(*) OVER recent AS INTEGER) AS n_hours,
       avg(rate) OVER recent AS mean_rate,
       CASE WHEN n_hours > 1 AND min(rate) OVER recent = max(rate) OVER recent THEN 0
            ELSE stddev_samp(rate) OVER recent END AS sd_rate,
       min(rate) OVER recent AS low_rate, max(rate) OVER recent AS high_rate
FROM ${priced_closes}
WINDOW recent AS (PARTITION BY currency ORDER BY date_hour RANGE INTERVAL 23 HOURS PRECEDING)
