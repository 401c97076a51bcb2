SELECT deal_hour, count(*) FILTER (side = 'buy') AS n_buys,
       count(*) FILTER (side = 'sell') AS n_sells,
       CAST(sum(greatest(position * open_rate, 0)) AS DECIMAL(30, 2)) AS bought_rub,
       CAST(sum(greatest(-position * open_rate, 0)) AS DECIMAL(30, 2)) AS sold_rub,
       CAST(sum(-position * open_rate) AS DECIMAL(30, 2)) AS net_cash_rub,
       first(currency ORDER BY open_rate DESC, currency) AS largest_currency,
       max(open_rate) / sum(open_rate) AS largest_share
FROM ${opened_deals}
WHERE side <> 'none'
GROUP BY ALL
