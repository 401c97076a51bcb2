SELECT r.origin, r.id, status_code, datetime, base, entry.key AS currency,
       TRY_CAST(CAST(entry.value AS VARCHAR) AS FLOAT) AS quote
FROM ${decoded_responses} r, json_each(r.rates) entry
WHERE coalesce(problem, 'no_date') = 'no_date'
QUALIFY row_number() OVER (PARTITION BY r.origin, r.id, entry.key ORDER BY entry.id DESC) = 1
