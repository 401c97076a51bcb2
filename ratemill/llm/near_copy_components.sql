WITH RECURSIVE split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS serial,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, serial,
           list_distinct([array_to_string(words[start:start + 2], ' ')
                          FOR start IN range(1, greatest(len(words) - 1, 2))
                          IF words <> []]) AS shingles
    FROM split
), postings AS (
    SELECT serial, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.serial, b.serial AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.serial <> b.serial
    GROUP BY a.serial, b.serial, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT serial, doc_id FROM sets
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (serial)
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE serial = sets.serial) AS component_id,
       (SELECT count(*) FROM links WHERE serial = sets.serial) AS n_links
FROM sets
