WITH summed AS (
    SELECT currency_name, date_hour, profit_fact,
           CAST(sum(profit_fact) OVER so_far AS DECIMAL(30, 2)) AS cumulative_profit,
           count(*) FILTER (profit_fact >= 0) OVER so_far AS streak
    FROM ${booked_deals}
    WINDOW so_far AS (PARTITION BY currency_name ORDER BY date_hour)
)
SELECT * EXCLUDE (streak),
       greatest(max(cumulative_profit) OVER (PARTITION BY currency_name ORDER BY date_hour), 0)
           AS peak_profit,
       CAST(peak_profit - cumulative_profit AS DECIMAL(30, 2)) AS drawdown,
       count(*) FILTER (profit_fact < 0) OVER (
           PARTITION BY currency_name, streak ORDER BY date_hour
       ) AS losing_streak
FROM summed
