WITH compared AS (
    SELECT *, min(msg_offset) OVER (PARTITION BY msg_value) AS first_offset,
           max(quote_time) OVER (ORDER BY msg_offset) AS newest_so_far
    FROM ${judged_messages}
)
SELECT date_trunc('hour', msg_time) AS msg_hour, count(*) AS n_messages,
       count(*) FILTER (quote_time IS NULL) AS n_unusable,
       count(msg_value) FILTER (first_offset < msg_offset) AS n_resent,
       count(*) FILTER (quote_time < msg_time - INTERVAL 60 SECONDS) AS n_late,
       count(*) FILTER (quote_time < newest_so_far) AS n_out_of_order
FROM compared
GROUP BY ALL
