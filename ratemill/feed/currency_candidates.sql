WITH codes AS (
    SELECT currency, count(*) AS n_quotes, min(datetime) AS first_time, max(datetime) AS last_time,
           first(quote ORDER BY datetime DESC, quote DESC) AS last_quote
    FROM ${parse_feed_quotes} ANTI JOIN dim_currency USING (currency)
    WHERE datetime IS NOT NULL AND quote > 0
    GROUP BY currency
)
SELECT *, coalesce(
           list_min([s FOR s IN [1, 10, 100, 1000] IF s / CAST(last_quote AS DOUBLE) >= 10]), 10000
       ) AS suggested_scale,
       regexp_full_match(currency, '[A-Z]{3}') AS is_well_formed
FROM codes
