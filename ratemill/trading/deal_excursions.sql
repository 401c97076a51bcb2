WITH valued AS (
    SELECT d.*, datetime, CAST(if(side = 'buy', 1000000, -1000000) AS DECIMAL(20)) AS position,
           CAST(position * (rate - open_rate) AS DECIMAL(20, 2)) AS worth
    FROM ${settled_deals} d JOIN ${priced_ticks} t
      ON t.currency = d.currency AND date_trunc('hour', datetime) = deal_hour + INTERVAL 1 HOUR
    WHERE side <> 'none'
)
SELECT currency, deal_hour, side, profit_fact, count(*) AS n_ticks, min(worth) AS worst_profit,
       max(worth) AS best_profit, first(datetime ORDER BY worth, datetime) AS worst_time
FROM valued
GROUP BY ALL
