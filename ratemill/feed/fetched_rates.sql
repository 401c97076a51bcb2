SELECT fetch_id, fetched_at, datetime AS date, currency, rate
FROM ${screened_quotes} JOIN history_responses ON origin = 'history' AND id = fetch_id
WHERE reason IS NULL AND snapshot_date BETWEEN DATE '2020-03-31' AND DATE '2024-03-31'
