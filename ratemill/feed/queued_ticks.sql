SELECT id AS msg_offset, datetime, currency, rate
FROM ${screened_quotes}
WHERE origin = 'queue' AND reason IS NULL
