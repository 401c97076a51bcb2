SELECT currency, grain, date_trunc(grain, datetime) AS period_start,
       first(rate ORDER BY datetime, rate DESC) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate,
       first(rate ORDER BY datetime DESC, rate DESC) AS close_rate, count(*) AS n_ticks
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM ${priced_ticks})
GROUP BY ALL
