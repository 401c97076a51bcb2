WITH moves AS (
    SELECT currency, CAST(datetime AS DATE) AS rate_day,
           ln(rate / lag(rate) OVER (PARTITION BY currency, rate_day ORDER BY datetime)) AS move
    FROM ${distinct_ticks}
)
SELECT currency, rate_day, count(*) AS n_moves, count(*) FILTER (move > 0) AS n_up,
       count(*) FILTER (move < 0) AS n_down, sqrt(sum(move * move)) AS volatility,
       max(abs(move)) AS largest_move
FROM moves
WHERE move IS NOT NULL
GROUP BY ALL
