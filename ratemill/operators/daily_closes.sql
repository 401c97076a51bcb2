SELECT currency, CAST(datetime AS DATE) AS rate_day, rate
FROM ${priced_ticks}
QUALIFY row_number() OVER (
    PARTITION BY currency, CAST(datetime AS DATE) ORDER BY datetime DESC, rate DESC
) = 1
