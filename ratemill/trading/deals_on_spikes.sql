WITH spikes AS MATERIALIZED ${rate_spikes},
closing_spikes AS (
    SELECT currency, date_trunc('hour', datetime) AS date_hour FROM spikes WHERE is_hour_close
),
corrected AS (
    WITH rates_current AS (
        FROM main.rates_current ANTI JOIN spikes USING (currency, datetime, rate)
    )
    FROM ${settled_deals}
)
SELECT d.currency, d.deal_hour, d.side,
       CASE WHEN o.currency = c.currency THEN 'both'
            WHEN o.currency IS NOT NULL THEN 'open' ELSE 'close' END AS spike_at,
       d.profit_fact, corrected.side AS corrected_side, corrected.profit_fact AS corrected_profit
FROM ${settled_deals} d
LEFT JOIN corrected USING (currency, deal_hour)
LEFT JOIN closing_spikes o ON o.currency = d.currency AND o.date_hour = deal_hour
LEFT JOIN closing_spikes c ON c.currency = d.currency AND c.date_hour = deal_hour + INTERVAL 1 HOUR
WHERE coalesce(o.currency, c.currency) IS NOT NULL
