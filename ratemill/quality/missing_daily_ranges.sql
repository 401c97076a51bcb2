WITH covered AS (
    SELECT currency, rate_day FROM ${daily_closes}
    UNION
    SELECT currency, rate_day FROM ${daily_rates}
), calendar AS (
    SELECT currency,
           CAST(unnest(generate_series(min(rate_day), DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE)
               AS rate_day
    FROM covered
    WHERE currency IN ${traded_codes}
    GROUP BY currency
), uncovered AS (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY rate_day) AS position,
           rate_day - CAST(position AS INTEGER) AS run
    FROM calendar ANTI JOIN covered USING (currency, rate_day)
)
SELECT currency, min(rate_day) AS first_day, max(rate_day) AS last_day,
       CAST(count(*) AS INTEGER) AS n_days
FROM uncovered
GROUP BY currency, run
