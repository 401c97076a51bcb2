WITH records AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), placed AS (
    SELECT *, row_number() OVER laid_out AS place,
           CAST((2 * sum(size) OVER laid_out - size) * 16 // (2 * sum(size) OVER ()) AS INTEGER)
               AS shard
    FROM records
    WINDOW laid_out AS (ORDER BY doc_id NULLS FIRST, size ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY place) - 1 AS slot
FROM placed
