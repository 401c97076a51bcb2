SELECT CAST(date_trunc('month', deal_hour) AS DATE) AS month_start, min_move_bp,
       count(*) AS n_deals, count(*) FILTER (d.profit_fact > 0) AS n_wins,
       CAST(sum(d.profit_fact) AS DECIMAL(30, 2)) AS profit_fact,
       CAST(sum(open_rate + close_rate) * 1000000 AS DECIMAL(30, 2)) AS turnover_rub,
       sum(d.profit_fact) / turnover_rub * 10000 AS break_even_bp
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 20, 50]) AS min_move_bp FROM ${settled_deals}) d
WHERE side <> 'none' AND profit_predicted >= CAST(open_rate AS DECIMAL(30, 8)) * 100 * min_move_bp
GROUP BY 1, 2
