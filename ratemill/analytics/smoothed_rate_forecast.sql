WITH levels AS (
    SELECT currency, date_hour, rate, list_reduce(
        list(CAST(rate AS DOUBLE)) OVER (PARTITION BY currency ORDER BY date_hour),
        lambda level, value: 0.3 * value + 0.7 * level
    ) AS smoothed_rate
    FROM ${priced_closes}
)
SELECT *, lag(smoothed_rate) OVER (PARTITION BY currency ORDER BY date_hour) AS forecast_rate
FROM levels
