WITH ticks AS (FROM rates_current WHERE currency IS NOT NULL AND datetime IS NOT NULL),
known AS (
    SELECT t.currency, t.datetime, f.datetime AS made_at, f.datetime_hour AS target_time,
           f.rate AS forecast_rate
    FROM (SELECT DISTINCT currency, datetime FROM ticks) t
    JOIN rates_predicted f
      ON f.currency = t.currency AND f.datetime <= t.datetime AND t.datetime < f.datetime_hour
    WHERE f.rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY t.currency, t.datetime ORDER BY made_at DESC, target_time, forecast_rate DESC
    ) = 1
)
SELECT currency, datetime, rate, made_at, target_time, forecast_rate,
       ['down', 'no motion', 'up'][sign(forecast_rate - rate) + 2] AS motion
FROM ticks LEFT JOIN known USING (currency, datetime)
