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
), cells AS (
    SELECT file_id, generate_subscripts(h.fields, 1)::INTEGER AS column_no,
        unnest(h.fields) AS column_name, unnest(r.fields) AS field
    FROM records AS h JOIN records AS r USING (file_id)
    WHERE h.record_no = 0 AND r.record_no > 0 AND len(h.fields) = len(r.fields)
), marked AS (
    SELECT *, field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') AS missing
    FROM cells
)
SELECT file_id, column_no, column_name, CASE
    WHEN bool_and(field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL)
        THEN 'bigint'
    WHEN bool_and(missing OR field SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN 'double'
    ELSE 'string' END AS inferred_type,
    count(*) FILTER (missing) AS n_missing
FROM marked GROUP BY file_id, column_no, column_name
