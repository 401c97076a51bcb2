WITH mart AS (
    SELECT currency, date_hour, count(*) AS n_names, sum(profit_fact) AS profit,
           min(least(coalesce(prev_rate_fact, 0), rate_fact)) AS lowest_rate
    FROM ${booked_deals} GROUP BY ALL
), late AS (
    SELECT DISTINCT currency, date_hour, true AS is_late
    FROM ${deal_book}
    WHERE date_diff('hour', prev.date_hour, date_hour) > 1
), ledger AS (
    SELECT currency, deal_hour + INTERVAL 1 HOUR AS date_hour, profit_fact AS profit
    FROM ${settled_deals}
)
SELECT currency, date_hour,
       CASE WHEN n_names > 1 THEN 'listed_twice'
            WHEN is_late THEN 'settled_late'
            WHEN coalesce(lowest_rate, 0) <= 0 THEN 'unpriced_close'
            ELSE 'other_forecast' END AS cause,
       CAST(coalesce(mart.profit, 0) AS DECIMAL(30, 2)) AS mart_profit,
       CAST(coalesce(ledger.profit, 0) AS DECIMAL(30, 2)) AS ledger_profit,
       CAST(mart_profit - ledger_profit AS DECIMAL(30, 2)) AS difference
FROM mart LEFT JOIN late USING (currency, date_hour) FULL JOIN ledger USING (currency, date_hour)
WHERE difference <> 0
