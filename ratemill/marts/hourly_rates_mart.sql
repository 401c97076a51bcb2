SELECT *
FROM ${hourly_rates_of_all_time}
WHERE date_hour BETWEEN TIMESTAMP '2024-02-29 12:30' AND TIMESTAMP '2024-03-31 12:30'
