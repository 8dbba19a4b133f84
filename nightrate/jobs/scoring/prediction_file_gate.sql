WITH files AS (
    SELECT batch_id, regexp_replace(file_text, '^[\s\v]+|[\s\v]+$', '', 'g') AS body,
        if(json_valid(body), body, NULL) AS document
    FROM prediction_files
), tokens AS (
    -- One token per field, with the comma or line end that follows it.
    SELECT batch_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT batch_id, regexp_extract_all(
            regexp_replace(body, '^\x{FEFF}', '') || chr(13) || chr(10),
            '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS found
        FROM files WHERE document IS NULL)
), placed AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
        count(*) FILTER (ends_with(token, chr(10))) OVER (PARTITION BY batch_id ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), records AS (
    SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY line_no) - 1 AS record_no,
        list(if(written LIKE '"%"', replace(written[2:-2], '""', '"'), written)
            ORDER BY token_no) AS fields
    FROM placed GROUP BY batch_id, line_no HAVING count(*) > 1 OR min(written) <> ''
), csv_columns AS (
    SELECT batch_id,
        coalesce(list_position(fields, 'predictions'), if(len(fields) = 1, 1, NULL)) AS position
    FROM records WHERE record_no = 0
), written_values AS (
    SELECT batch_id, generate_subscripts(items, 1) - 1 AS row_no, 'json' AS file_format,
        regexp_replace(unnest(items)::VARCHAR, '^\[(.*)\]$', '\1') AS written
    FROM (SELECT batch_id, json_extract(document, '$.predictions[*]') AS items FROM files)
    UNION ALL
    SELECT batch_id, record_no - 1, 'csv', trim(fields[position], ' ')
    FROM records JOIN csv_columns USING (batch_id) WHERE record_no > 0 AND position IS NOT NULL
), predictions AS (
    SELECT batch_id, row_no::INTEGER AS row_no, file_format,
        if(written SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
            AND isfinite(try_cast(written AS DOUBLE)), try_cast(written AS DOUBLE), NULL)
            AS prediction
    FROM written_values
), truth AS (
    SELECT batch_id, if(isfinite(price), price, NULL) AS price,
        row_number() OVER (PARTITION BY batch_id ORDER BY row_no) - 1 AS row_no
    FROM holdout_rows
), measured AS (
    SELECT batch_id, count(*) AS n_rows, count(price - prediction) AS n_pairs,
        if(min(price) = max(price), 0, 1 - avg((price - prediction) ** 2) / var_pop(price)) AS r2,
        avg(abs(price - prediction)) AS mae
    FROM truth LEFT JOIN predictions USING (batch_id, row_no) GROUP BY batch_id
), returned AS (
    SELECT batch_id, count(*) AS n_values FROM predictions GROUP BY batch_id
), judged AS (
    SELECT batch_id, n_rows, r2, mae, CASE
        WHEN n_rows IS NULL THEN 'no_test_data'
        WHEN coalesce(body, '') = '' THEN 'no_predictions'
        WHEN position IS NULL AND json_type(document, '$.predictions') IS DISTINCT FROM 'ARRAY'
            THEN 'bad_format'
        WHEN n_values IS DISTINCT FROM n_rows THEN 'count_mismatch'
        WHEN n_pairs < n_rows THEN 'bad_values'
        WHEN r2 < 0.5 OR mae > 40 THEN 'failed' ELSE 'passed' END AS status
    FROM measured FULL JOIN files USING (batch_id)
    LEFT JOIN csv_columns USING (batch_id) LEFT JOIN returned USING (batch_id)
)
SELECT batch_id, status,
    CASE status WHEN 'passed' THEN 0 WHEN 'no_test_data' THEN 2 WHEN 'no_predictions' THEN 3
        WHEN 'bad_format' THEN 4 ELSE 1 END AS exit_code,
    coalesce(n_rows, 0) AS n_rows,
    if(status IN ('passed', 'failed'), r2, NULL) AS r2,
    if(status IN ('passed', 'failed'), mae, NULL) AS mae
FROM judged
