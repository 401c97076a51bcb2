WITH marked AS (
    SELECT currency, datetime,
           datetime - lag(datetime) OVER (PARTITION BY currency ORDER BY datetime)
               > INTERVAL 30 MINUTES AS after_pause
    FROM rates_current
    WHERE currency IS NOT NULL AND datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY currency ORDER BY datetime) AS pauses
    FROM marked
)
SELECT currency, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS n_ticks
FROM numbered
GROUP BY currency, pauses
