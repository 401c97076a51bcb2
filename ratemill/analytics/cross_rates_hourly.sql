WITH scales AS (
    SELECT currency, min(scale) AS scale
    FROM dim_currency WHERE NOT is_basic AND scale > 0 GROUP BY currency
), prices AS (
    SELECT currency, date_hour, rate / scale AS price
    FROM ${priced_closes} JOIN scales USING (currency)
), busiest AS (
    SELECT currency FROM ${priced_ticks} JOIN scales USING (currency)
    GROUP BY currency ORDER BY count(*) DESC, currency LIMIT 1
)
SELECT p.currency, date_hour, a.currency AS anchor, p.price / a.price AS cross_rate
FROM prices p JOIN prices a USING (date_hour)
WHERE a.currency = (FROM busiest) AND p.currency <> a.currency
