WITH held AS (
    SELECT c.currency, date_hour, rate, CAST(coalesce(d.position, 0) AS BIGINT) AS position
    FROM ${priced_closes} c
    LEFT JOIN ${opened_deals} d ON d.currency = c.currency AND deal_hour = date_hour
)
SELECT *, position - lag(position, 1, 0) OVER (PARTITION BY currency ORDER BY date_hour)
              AS order_units,
       CAST(-order_units * rate AS DECIMAL(20, 2)) AS cash_rub
FROM held
QUALIFY order_units <> 0
