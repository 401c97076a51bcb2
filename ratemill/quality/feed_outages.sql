WITH messages AS ${judged_messages},
gaps AS (
    SELECT msg_time AS outage_start, lead(msg_time) OVER (ORDER BY msg_time) AS outage_end
    FROM (SELECT DISTINCT msg_time FROM messages WHERE quote_time IS NOT NULL)
)
SELECT outage_start, outage_end, date_sub('second', outage_start, outage_end) AS gap_seconds,
       count(msg_offset) AS n_unusable
FROM gaps LEFT JOIN messages ON outage_start < msg_time AND msg_time < outage_end
WHERE outage_end > outage_start + INTERVAL 60 SECONDS
GROUP BY ALL
