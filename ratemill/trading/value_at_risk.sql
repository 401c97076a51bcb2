WITH deals AS (
    SELECT currency, CAST(deal_hour AS DATE) AS deal_day, profit_fact
    FROM ${settled_deals}
    WHERE side <> 'none'
), histories AS (
    SELECT d.currency, d.deal_day, h.profit_fact, count(*) OVER history AS n_history
    FROM (SELECT DISTINCT currency, deal_day FROM deals) d
    JOIN deals h ON h.currency = d.currency AND d.deal_day - h.deal_day BETWEEN 1 AND 30
    WINDOW history AS (PARTITION BY d.currency, d.deal_day)
    QUALIFY row_number() OVER (history ORDER BY h.profit_fact) <= ceil(n_history / 20)
), limits AS (
    SELECT currency, deal_day, n_history, -max(profit_fact) AS loss_limit,
           -avg(profit_fact) AS expected_shortfall
    FROM histories
    WHERE n_history >= 20
    GROUP BY ALL
)
SELECT limits.*, count(*) AS n_deals, count(*) FILTER (profit_fact < -loss_limit) AS n_breaches
FROM limits JOIN deals USING (currency, deal_day)
GROUP BY ALL
