WITH moves AS (
    SELECT *, ['down', 'no motion', 'up'] AS motions,
           CAST(prev.rate_future - prev.rate_fact AS DECIMAL(30, 8)) AS predicted,
           CAST(rate_fact - prev.rate_fact AS DECIMAL(30, 8)) AS fact,
           CAST(rate_future - rate_fact AS DECIMAL(30, 8)) AS future
    FROM ${deal_book}
)
SELECT date_hour, currency_name, prev.rate_fact AS prev_rate_fact,
       prev.rate_future AS rate_predicted, rate_fact, rate_future,
       motions[sign(predicted) + 2] AS motion_predicted,
       motions[sign(fact) + 2] AS motion_fact,
       motions[sign(future) + 2] AS motion_future,
       CAST(abs(predicted) * 1000000 AS DECIMAL(20, 2)) AS profit_predicted,
       CAST(CASE WHEN prev IS NULL OR rate_fact IS NULL THEN NULL
                 WHEN predicted > 0 THEN fact
                 WHEN predicted < 0 THEN -fact
                 ELSE 0 END * 1000000 AS DECIMAL(20, 2)) AS profit_fact,
       CAST(abs(future) * 1000000 AS DECIMAL(20, 2)) AS profit_future,
       currency
FROM moves
