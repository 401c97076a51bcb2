WITH errors AS (
    SELECT *, forecast_rate - close_rate AS error, open_rate - close_rate AS naive_error
    FROM ${settled_deals}
)
SELECT currency, CAST(date_trunc('week', deal_hour) AS DATE) AS week_start, count(*) AS n_hours,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(pow(error, 2))) AS rmse,
       avg(abs(error) / close_rate) AS mape, avg(abs(naive_error)) AS naive_mae,
       sum(abs(error)) < sum(abs(naive_error)) AS beats_naive
FROM errors
GROUP BY ALL
