SELECT d.currency, deal_hour, side, open_rate, forecast_rate, c.rate AS close_rate,
       CAST(position * (forecast_rate - open_rate) AS DECIMAL(20, 2)) AS profit_predicted,
       CAST(position * (c.rate - open_rate) AS DECIMAL(20, 2)) AS profit_fact
FROM ${opened_deals} d
JOIN ${priced_closes} c ON c.currency = d.currency AND date_hour = deal_hour + INTERVAL 1 HOUR
