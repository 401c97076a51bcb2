WITH closes AS (FROM ${daily_closes} WHERE currency IN ${traded_codes}),
changes AS (
    SELECT c.rate_day, if(c.rate > p.rate, 'up', 'down') AS motion, c.currency,
           p.rate AS prev_rate, c.rate AS close_rate,
           round((c.rate - p.rate) * 1e8) / round(p.rate * 1e8) AS relative_change
    FROM closes c JOIN closes p ON p.currency = c.currency AND p.rate_day = c.rate_day - 1
    WHERE c.rate <> p.rate
)
SELECT rate_day, motion, CAST(row_number() OVER (
           PARTITION BY rate_day, motion ORDER BY abs(relative_change) DESC, currency
       ) AS INTEGER) AS place,
       currency, prev_rate, close_rate, relative_change
FROM changes
QUALIFY place <= 5
