WITH rates_current AS ${stored_and_queued_ticks}
SELECT *
FROM ${hourly_rates_of_all_time}
WHERE date_hour BETWEEN TIMESTAMP '2024-03-02 12:30' AND TIMESTAMP '2024-04-02 12:30'
