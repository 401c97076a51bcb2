SELECT d.currency, deal_hour, side, open_rate, date_hour AS resume_hour, c.rate AS resume_rate,
       CAST(position * (c.rate - open_rate) AS DECIMAL(20, 2)) AS late_profit
FROM ${opened_deals} d
ASOF LEFT JOIN ${priced_closes} c ON c.currency = d.currency AND deal_hour < date_hour
WHERE side <> 'none' AND date_hour IS DISTINCT FROM deal_hour + INTERVAL 1 HOUR
