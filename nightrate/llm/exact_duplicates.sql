WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
    FROM documents
), grouped AS (
    SELECT doc_id, plain,
        first(doc_id) OVER (PARTITION BY plain ORDER BY n_points DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY plain) AS group_size
    FROM squeezed
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(plain) AS text_sha256
FROM grouped
