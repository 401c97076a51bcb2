WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS serial,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE kind = 'item' AND words <> []
), runs AS (
    SELECT kind, id, serial, width, len(words) AS n_words,
           unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[at_word:at_word + width - 1]
                   FOR at_word IN range(1, len(words) - width + 2)]) AS run
    FROM split, widths
), hit_words AS (
    SELECT d.serial, CAST(i.id AS VARCHAR) AS item,
           unnest(range(d.start, d.start + d.width)) AS word
    FROM runs d JOIN runs i USING (run)
    WHERE d.kind = 'document' AND i.kind = 'item' AND i.width = least(i.n_words, 13)
), hits AS (
    SELECT serial, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (serial)
WHERE kind = 'document'
