WITH closes AS ${priced_closes},
moves AS (
    SELECT c.currency, c.date_hour, ln(round(c.rate * 1e8) / round(p.rate * 1e8)) AS move
    FROM closes c
    JOIN closes p ON p.currency = c.currency AND p.date_hour = c.date_hour - INTERVAL 1 HOUR
), busiest AS (
    SELECT currency FROM ${priced_ticks} GROUP BY currency ORDER BY count(*) DESC, currency LIMIT 1
)
SELECT m.currency, CAST(date_trunc('month', date_hour) AS DATE) AS month_start,
       a.currency AS anchor, count(*) AS n_hours,
       CASE WHEN count(DISTINCT a.move) = 1 THEN NULL
            WHEN count(DISTINCT m.move) = 1 THEN 0 ELSE regr_slope(m.move, a.move) END AS beta,
       CASE WHEN count(DISTINCT a.move) > 1 AND count(DISTINCT m.move) > 1
            THEN corr(m.move, a.move) END AS correlation
FROM moves m JOIN moves a USING (date_hour)
WHERE a.currency = (FROM busiest) AND m.currency <> a.currency
GROUP BY ALL
HAVING n_hours >= 5
