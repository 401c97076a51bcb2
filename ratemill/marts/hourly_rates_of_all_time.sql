WITH in_force AS ${forecasts_in_force}
SELECT s.date_hour, listed.currency, listed.id AS currency_id, s.rate,
       made_for.rate AS rate_predicted, made_in.rate AS rate_future
FROM ${hourly_series_with_source} s
LEFT JOIN in_force made_for ON made_for.currency = s.currency AND made_for.target_time = s.date_hour
LEFT JOIN in_force made_in ON made_in.currency = s.currency AND made_in.made_hour = s.date_hour
LEFT JOIN dim_currency listed ON listed.currency = s.currency
