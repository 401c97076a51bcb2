WITH deals AS ${deals_mart},
hours AS (
    SELECT currency, date_hour, count(h.rate_predicted) > 0 AS has_forecast,
           count(d.currency_name) > 0 AS is_ticked, count(d.profit_fact) > 0 AS is_booked
    FROM ${hourly_rates_mart} h LEFT JOIN deals d USING (currency, date_hour)
    WHERE currency IS NOT NULL
    GROUP BY ALL
)
SELECT currency, CAST(date_hour AS DATE) AS rate_day, count(*) AS n_hours,
       count(*) FILTER (has_forecast) AS n_forecast,
       count(*) FILTER (is_ticked) AS n_ticked,
       count(*) FILTER (is_booked) AS n_booked,
       min(date_hour) FILTER (NOT has_forecast) AS first_missing
FROM hours
GROUP BY ALL
