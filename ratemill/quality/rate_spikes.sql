SELECT currency, datetime, rate, lag(rate) OVER history AS prev_rate,
       lead(rate) OVER history AS next_rate,
       date_diff('hour', datetime, lead(datetime) OVER history) > 0 AS is_hour_close
FROM ${distinct_ticks}
WINDOW history AS (PARTITION BY currency ORDER BY datetime)
QUALIFY (rate > 1.05 * prev_rate AND rate > 1.05 * next_rate)
     OR (rate < 0.95 * prev_rate AND rate < 0.95 * next_rate)
