SELECT currency, date_trunc('hour', datetime) AS date_hour, max(datetime) AS datetime,
       first(rate ORDER BY datetime DESC, rate DESC NULLS LAST) AS rate
FROM rates_current
GROUP BY 1, 2
