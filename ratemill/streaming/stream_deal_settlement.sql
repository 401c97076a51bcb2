SELECT currency, CAST(deal_hour AS DATE) AS deal_day, count(*) FILTER (side = 'buy') AS n_buys,
       count(*) FILTER (side = 'sell') AS n_sells, count(*) FILTER (side = 'none') AS n_none,
       CAST(sum(profit_predicted) AS DECIMAL(30, 2)) AS profit_predicted,
       CAST(sum(profit_fact) AS DECIMAL(30, 2)) AS profit_fact
FROM ${settled_deals}
GROUP BY ALL
