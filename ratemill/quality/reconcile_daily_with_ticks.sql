SELECT currency, rate_day, t.rate AS tick_rate, d.rate AS daily_rate,
       t.rate - d.rate AS difference,
       CASE WHEN d.rate IS NULL THEN 'ticks_only'
            WHEN t.rate IS NULL THEN 'daily_only'
            WHEN abs(difference) * 200 <= d.rate THEN 'agree' ELSE 'differ' END AS status
FROM ${daily_closes} t FULL JOIN ${daily_rates} d USING (currency, rate_day)
