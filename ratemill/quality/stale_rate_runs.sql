WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY datetime)
                  - row_number() OVER (PARTITION BY currency, rate ORDER BY datetime) AS run,
           max(datetime) OVER (PARTITION BY currency) AS last_time
    FROM ${distinct_ticks}
)
SELECT currency, min(datetime) AS run_start, max(datetime) AS run_end, rate, count(*) AS n_ticks,
       run_end = max(last_time) AS is_open
FROM numbered
GROUP BY currency, rate, run
HAVING run_end >= run_start + INTERVAL 2 HOURS
