WITH moments AS (
    SELECT currency, CAST(datetime AS DATE) AS tick_day, datetime, count(*) AS n,
           count(DISTINCT [rate]) AS n_different, count(DISTINCT rate) AS n_rates,
           count(*) FILTER (rate IS NULL OR rate <= 0) AS n_bad
    FROM rates_current
    WHERE currency IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
), spaced AS (
    SELECT *, lag(datetime, 1, CAST(tick_day AS TIMESTAMP)) OVER in_day AS since,
           lead(datetime, 1, CAST(tick_day + 1 AS TIMESTAMP)) OVER in_day AS till
    FROM moments
    WINDOW in_day AS (PARTITION BY currency, tick_day ORDER BY datetime)
)
SELECT currency, tick_day, CAST(sum(n) AS BIGINT) AS n_ticks,
       CAST(sum(n - n_different) AS BIGINT) AS n_repeats,
       count(*) FILTER (n_rates > 1) AS n_conflicts, CAST(sum(n_bad) AS BIGINT) AS n_bad_rates,
       CAST(count(DISTINCT hour(datetime)) AS INTEGER) AS hours_observed,
       max(greatest(date_sub('second', since, datetime), date_sub('second', datetime, till)))
           AS longest_gap_seconds
FROM spaced
GROUP BY ALL
