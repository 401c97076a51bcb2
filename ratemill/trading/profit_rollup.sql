WITH dated AS (
    SELECT *, CAST(date_trunc('month', date_hour) AS DATE) AS month_start,
           CAST(date_hour AS DATE) AS deal_day
    FROM ${booked_deals}
)
SELECT CASE grouping(currency_name, month_start, deal_day)
            WHEN 0 THEN 'currency_day' WHEN 1 THEN 'currency_month' WHEN 3 THEN 'currency'
            WHEN 5 THEN 'month' ELSE 'total' END AS grain,
       currency_name, month_start, deal_day, count(*) AS n_hours,
       count(*) FILTER (profit_fact > 0) AS n_wins, count(*) FILTER (profit_fact < 0) AS n_losses,
       CAST(coalesce(sum(profit_predicted), 0) AS DECIMAL(30, 2)) AS profit_predicted,
       CAST(coalesce(sum(profit_fact), 0) AS DECIMAL(30, 2)) AS profit_fact
FROM dated
GROUP BY GROUPING SETS (ROLLUP (currency_name, month_start, deal_day), (month_start))
