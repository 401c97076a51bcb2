WITH unlisted AS MATERIALIZED (
    SELECT DISTINCT currency, false AS is_basic, 100 AS scale
    FROM ${decoded_quotes} ANTI JOIN dim_currency USING (currency)
    WHERE regexp_full_match(currency, '[A-Z0-9]{3}')
), new_ticks AS MATERIALIZED (
    WITH dim_currency AS (FROM unlisted) FROM ${queued_ticks}
), new_codes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY currency)
              + (SELECT coalesce(max(id), 0) FROM dim_currency) AS new_id
    FROM unlisted SEMI JOIN new_ticks USING (currency)
), new_daily AS (
    WITH dim_currency AS (FROM new_codes) FROM ${fetched_rates}
), earlier AS (
    SELECT 'rates_current' AS table_name, currency, rate FROM rates_current
    UNION ALL SELECT 'rates_daily', currency, rate FROM rates_daily
    UNION ALL SELECT 'rates_predicted', currency, rate FROM rates_predicted
), later AS (
    FROM earlier ANTI JOIN new_codes USING (currency)
    UNION ALL SELECT 'rates_current', currency, rate FROM new_ticks
    UNION ALL SELECT 'rates_daily', currency, rate FROM new_daily
)
SELECT table_name, currency, new_id, count(*) FILTER (NOT is_later) AS rows_before,
       count(*) FILTER (is_later) AS rows_after,
       CAST(sum(rate) FILTER (is_later) AS DECIMAL(30, 8)) AS rate_sum
FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM later)
LEFT JOIN new_codes USING (currency)
GROUP BY ALL
