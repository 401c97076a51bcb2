WITH hours AS (
    SELECT d.*, earlier.rate AS prev_rate,
           unnest(['forecast', 'momentum', 'always_buy', 'hindsight']) AS strategy
    FROM ${settled_deals} d
    LEFT JOIN ${priced_closes} earlier
      ON earlier.currency = d.currency AND date_hour = deal_hour - INTERVAL 1 HOUR
), held AS (
    SELECT *, CAST(CASE strategy WHEN 'forecast' THEN sign(forecast_rate - open_rate)
                                 WHEN 'momentum' THEN coalesce(sign(open_rate - prev_rate), 0)
                                 WHEN 'always_buy' THEN 1
                                 ELSE sign(close_rate - open_rate) END AS DECIMAL(20)) AS position,
           position * 1000000 * (close_rate - open_rate) AS profit
    FROM hours
)
SELECT currency, strategy, count(*) FILTER (position <> 0) AS n_deals,
       count(*) FILTER (profit > 0) AS n_wins, CAST(sum(profit) AS DECIMAL(30, 2)) AS profit_fact
FROM held
GROUP BY ALL
