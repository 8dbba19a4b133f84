WITH tokens AS (
    -- One token per field, with the comma or line end that follows it.
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', '') || chr(13) || chr(10),
            '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS found
        FROM upload_files WHERE ends_with(file_name, '.csv'))
), placed AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
        count(*) FILTER (ends_with(token, chr(10))) OVER (PARTITION BY file_id ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
        list(if(written LIKE '"%"', replace(written[2:-2], '""', '"'), written)
            ORDER BY token_no) AS fields
    FROM placed GROUP BY file_id, line_no HAVING count(*) > 1 OR min(written) <> ''
), expected AS (
    SELECT ['id', 'name', 'host_id', 'host_name', 'neighbourhood_group', 'neighbourhood',
        'latitude', 'longitude', 'room_type', 'price', 'minimum_nights', 'number_of_reviews',
        'last_review', 'reviews_per_month', 'calculated_host_listings_count',
        'availability_365'] AS names
), accepted AS (
    SELECT file_id FROM records WHERE record_no = 0 AND fields = (SELECT names FROM expected)
), judged AS (
    SELECT file_id, v, CASE
        WHEN len(v) <> 16 THEN 'bad_length'
        WHEN [x FOR x IN [v[1], v[3]] IF x IS NOT NULL AND NOT
                (x SIMILAR TO '[+-]?[0-9]+' AND try_cast(x AS BIGINT) IS NOT NULL)] <> []
            OR [x FOR x IN [v[11], v[12], v[15], v[16]] IF x IS NOT NULL AND NOT
                (x SIMILAR TO '[+-]?[0-9]+' AND try_cast(x AS INTEGER) IS NOT NULL)] <> []
            OR [x FOR x IN [v[7], v[8], v[10], v[14]] IF x IS NOT NULL AND NOT
                (x SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                    AND coalesce(isfinite(try_cast(x AS DOUBLE)), false))] <> []
        THEN 'bad_number' ELSE 'good' END AS outcome
    FROM (
        SELECT file_id, [
            if(x IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, x)
            FOR x IN fields] AS v
        FROM records SEMI JOIN accepted USING (file_id) WHERE record_no > 0)
), files AS (
    SELECT file_id, CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
        WHEN file_id IN (FROM accepted) THEN 'read' ELSE 'bad_header' END AS status
    FROM upload_files
)
SELECT file_id, status,
    if(status = 'read', count(*) FILTER (outcome = 'good'), NULL) AS n_good,
    if(status = 'read', count(*) FILTER (outcome = 'bad_length'), NULL) AS n_bad_length,
    if(status = 'read', count(*) FILTER (outcome = 'bad_number'), NULL) AS n_bad_number
FROM files LEFT JOIN judged USING (file_id)
GROUP BY file_id, status
