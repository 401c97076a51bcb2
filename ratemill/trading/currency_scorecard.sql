SELECT currency_name, count(*) AS n_deals,
       CAST(sum(profit_fact) AS DECIMAL(30, 2)) AS total_profit,
       max(profit_fact) AS best_profit, min(profit_fact) AS worst_profit,
       list(profit_fact ORDER BY profit_fact)[(count(*) + 1) // 2] AS median_profit,
       count(*) FILTER (profit_fact > 0) / count(*) AS hit_rate,
       coalesce(sum(profit_fact) FILTER (profit_fact > 0), 0)
           / -sum(profit_fact) FILTER (profit_fact < 0) AS profit_factor,
       rank() OVER (ORDER BY sum(profit_fact) DESC) AS place
FROM ${booked_deals}
WHERE motion_predicted IN ('up', 'down')
GROUP BY currency_name
