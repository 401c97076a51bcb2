SELECT currency, date_trunc('hour', datetime) AS date_hour, rate
FROM ${priced_ticks}
QUALIFY row_number() OVER (
    PARTITION BY currency, date_trunc('hour', datetime) ORDER BY datetime DESC, rate DESC
) = 1
