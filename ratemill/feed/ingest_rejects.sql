SELECT id AS msg_offset, currency, reason
FROM ${screened_quotes}
WHERE origin = 'queue' AND reason IS NOT NULL
UNION
SELECT id, NULL, problem FROM ${decoded_responses} WHERE origin = 'queue' AND problem IS NOT NULL
