SELECT date, currency, rate, 'stored' AS source FROM rates_daily
UNION ALL
SELECT CAST(rate_day AS TIMESTAMP), currency, rate, 'ticks'
FROM ${daily_closes} ANTI JOIN ${daily_rates} USING (currency, rate_day)
WHERE rate_day < DATE '2024-02-29'
