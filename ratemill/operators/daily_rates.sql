SELECT currency, CAST(date AS DATE) AS rate_day, rate
FROM rates_daily
WHERE date IS NOT NULL AND currency IS NOT NULL AND rate > 0
QUALIFY row_number() OVER (
    PARTITION BY currency, CAST(date AS DATE) ORDER BY date DESC, rate DESC
) = 1
