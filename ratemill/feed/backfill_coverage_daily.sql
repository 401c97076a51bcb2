WITH responses AS (
    SELECT snapshot_date, id, datetime, problem IS NULL AS is_usable
    FROM history_responses JOIN ${decoded_responses} ON origin = 'history' AND id = fetch_id
), codes AS (
    SELECT snapshot_date, currency, count(DISTINCT quote) AS n_quotes
    FROM responses JOIN ${decoded_quotes} USING (id)
    WHERE origin = 'history' AND is_usable AND quote > 0
    GROUP BY ALL
), days AS (
    SELECT CAST(midnight AS DATE) AS day
    FROM generate_series(DATE '2020-03-31', DATE '2024-03-31', INTERVAL 1 DAY) t(midnight)
)
SELECT day AS snapshot_date, count(id) AS n_responses, count(id) FILTER (is_usable) AS n_usable,
       count(id) FILTER (is_usable AND CAST(datetime AS DATE) <> day) AS n_misdated,
       (SELECT count(*) FROM codes WHERE codes.snapshot_date = day) AS n_codes,
       (SELECT count(*) FROM codes WHERE codes.snapshot_date = day AND n_quotes > 1) AS n_revised
FROM days LEFT JOIN responses ON responses.snapshot_date = day
GROUP BY day
