WITH rates AS (
    SELECT currency, max(datetime) AS tick_time, arg_max(rate, datetime) AS rate,
           arg_max(rate, datetime) FILTER (datetime <= TIMESTAMP '2024-03-30 12:30') AS rate_day_ago
    FROM ${distinct_ticks}
    WHERE datetime <= TIMESTAMP '2024-03-31 12:30'
    GROUP BY currency
), outlook AS (
    SELECT currency, first(rate ORDER BY datetime DESC, rate DESC) AS forecast_rate
    FROM rates_predicted
    WHERE rate IS NOT NULL AND datetime <= TIMESTAMP '2024-03-31 12:30'
      AND datetime_hour = TIMESTAMP '2024-03-31 13:00'
    GROUP BY currency
)
SELECT currency, tick_time, rate, rate_day_ago, rate - rate_day_ago AS rate_change, forecast_rate,
       CASE WHEN forecast_rate > rate THEN 'buy'
            WHEN forecast_rate < rate THEN 'sell' ELSE 'none' END AS side,
       CAST(CAST(abs(forecast_rate - rate) AS DECIMAL(30, 8)) * 1000000 AS DECIMAL(20, 2))
           AS profit_future
FROM ${traded_codes} LEFT JOIN rates USING (currency) LEFT JOIN outlook USING (currency)
