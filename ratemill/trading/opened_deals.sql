SELECT c.currency, date_hour AS deal_hour,
       ['sell', 'none', 'buy'][sign(f.rate - c.rate) + 2] AS side,
       c.rate AS open_rate, f.rate AS forecast_rate,
       CAST(sign(f.rate - c.rate) AS DECIMAL(20)) * 1000000 AS position
FROM ${priced_closes} c
JOIN rates_predicted f ON f.currency = c.currency AND date_trunc('hour', f.datetime) = date_hour
WHERE c.currency IN ${traded_codes}
  AND f.rate IS NOT NULL AND f.datetime_hour = date_hour + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY c.currency, date_hour ORDER BY f.datetime DESC, f.rate DESC
) = 1
