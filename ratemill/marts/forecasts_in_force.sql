SELECT currency, date_trunc('hour', datetime_hour) AS target_hour, datetime_hour AS target_time,
       date_trunc('hour', datetime) AS made_hour, rate,
       count(*) OVER rivals - 1 AS n_superseded,
       min(rate) OVER rivals AS low_rate, max(rate) OVER rivals AS high_rate
FROM rates_predicted
WINDOW rivals AS (PARTITION BY currency, date_trunc('hour', datetime_hour))
QUALIFY row_number() OVER (
    rivals ORDER BY datetime DESC NULLS FIRST, rate DESC NULLS LAST, datetime_hour
) = 1
