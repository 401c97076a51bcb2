SELECT id AS msg_offset, status_code, datetime, base, currency, quote
FROM ${decoded_quotes}
WHERE origin = 'queue'
