SELECT CAST(datetime AS DATE) AS tick_day, CAST(sum(copies) AS BIGINT) AS rows_before,
       count(*) AS rows_after, count(DISTINCT currency) AS n_currencies,
       CAST(sum(rate) AS DECIMAL(30, 8)) AS rate_sum
FROM (SELECT *, count(*) AS copies FROM rates_current GROUP BY ALL)
GROUP BY ALL
