SELECT currency, date_trunc('hour', datetime) AS date_hour, max(datetime) AS datetime,
       first(rate ORDER BY datetime DESC, rate DESC NULLS LAST) AS rate, count(*) AS n_ticks
FROM rates_current
WHERE currency IS NOT NULL AND datetime IS NOT NULL
GROUP BY 1, 2
