WITH held AS (
    SELECT currency, CAST(datetime AS DATE) AS rate_day, rate,
           lead(datetime, 1, CAST(rate_day + 1 AS TIMESTAMP)) OVER (
               PARTITION BY currency, rate_day ORDER BY datetime
           ) AS till,
           date_sub('microsecond', datetime, till) / 1e6 AS seconds
    FROM ${distinct_ticks}
)
SELECT currency, rate_day, count(*) AS n_ticks, sum(seconds) AS covered_seconds,
       sum(rate * seconds) / sum(seconds) AS weighted_rate
FROM held
GROUP BY ALL
