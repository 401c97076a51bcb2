SELECT time_bucket(INTERVAL 5 MINUTES, msg_time) AS window_start,
       count(*) AS n_messages,
       count(*) - count(quote_time) AS n_unusable,
       count(*) FILTER (msg_time - quote_time > INTERVAL 60 SECONDS) AS n_late,
       max(quote_time) AS newest_quote
FROM ${judged_messages}
GROUP BY ALL
