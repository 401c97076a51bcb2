WITH kept AS (
    SELECT currency, CAST(date AS DATE) AS rate_day,
           first(rate ORDER BY date DESC, rate DESC NULLS LAST) AS old_rate
    FROM rates_daily
    WHERE currency IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), arrived AS (
    SELECT currency, CAST(date AS DATE) AS rate_day,
           first(rate ORDER BY fetched_at DESC, fetch_id DESC, rate DESC) AS new_rate
    FROM ${fetched_rates}
    GROUP BY ALL
)
SELECT currency, rate_day, coalesce(new_rate, old_rate) AS rate, old_rate,
       CASE WHEN kept.currency IS NULL THEN 'inserted'
            WHEN rate IS DISTINCT FROM old_rate THEN 'updated' ELSE 'kept' END AS outcome
FROM kept FULL JOIN arrived USING (currency, rate_day)
