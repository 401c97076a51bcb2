SELECT f.currency, f.datetime AS made_at, datetime_hour AS target_time, f.rate AS forecast_rate,
       count(*) AS n_ticks, avg(abs(f.rate - t.rate)) AS mean_abs_error,
       max(abs(f.rate - t.rate)) AS max_abs_error
FROM (SELECT DISTINCT * FROM rates_predicted WHERE datetime IS NOT NULL AND rate IS NOT NULL) f
JOIN ${priced_ticks} t
  ON t.currency = f.currency
 AND t.datetime >= datetime_hour AND t.datetime < datetime_hour + INTERVAL 1 HOUR
GROUP BY ALL
