WITH texts AS (
    SELECT 'queue' AS origin, msg_offset AS id, TRY(decode(msg_value)) AS body FROM rate_messages
    UNION ALL
    SELECT 'history', fetch_id, body FROM history_responses
), documents AS (
    SELECT origin, id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM texts
), fields AS (
    SELECT *, doc ->> '$$.response.date' AS iso, json_extract(doc, '$$.response.rates') AS rates
    FROM documents
)
SELECT origin, id, rates,
       TRY_CAST(json_extract(doc, '$$.meta.code') AS INTEGER) AS status_code,
       doc ->> '$$.response.base' AS base,
       CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z?)?')
            THEN TRY_CAST(iso AS TIMESTAMP)
            WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT[\d:.]+[+-][\d:]+')
            THEN make_timestamp(epoch_us(TRY_CAST(iso AS TIMESTAMPTZ))) END AS datetime,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN coalesce(len(json_keys(rates)), 0) = 0 THEN 'no_rates'
            WHEN len([q FOR q IN json_extract(rates, '$$.*')
                      IF json_type(q) IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')]) > 0
            THEN 'text_quote'
            WHEN datetime IS NULL THEN 'no_date' END AS problem
FROM fields
