SELECT origin, q.id, datetime, currency, scale,
       TRY_CAST(CAST(1 / nullif(CAST(quote AS DOUBLE), 0) * scale AS VARCHAR) AS DECIMAL(13, 8))
           AS rate,
       CASE WHEN quote IS NULL THEN 'null_quote'
            WHEN quote <= 0 THEN 'not_positive'
            WHEN scale IS NULL THEN 'no_scale'
            WHEN rate IS NULL THEN 'overflow' END AS reason
FROM ${decoded_quotes} q JOIN dim_currency USING (currency)
WHERE NOT is_basic AND datetime IS NOT NULL
