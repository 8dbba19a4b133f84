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
), files AS (
    SELECT file_id, artifact_id, coalesce(fields, []) AS header
    FROM upload_files LEFT JOIN (FROM records WHERE record_no = 0) USING (file_id)
    WHERE ends_with(file_name, '.csv')
), usable AS (
    SELECT artifact_id, bool_and(
        list_sort([x FOR x IN header IF x IN ('price', 'longitude', 'latitude')])
        = ['latitude', 'longitude', 'price']) AS ok
    FROM files GROUP BY artifact_id
), numbers AS (
    SELECT artifact_id, [
        if(x SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?',
            try_cast(x AS DOUBLE), NULL)
        FOR x IN [fields[list_position(header, name)]
            FOR name IN ['price', 'longitude', 'latitude']]] AS v
    FROM records JOIN files USING (file_id) WHERE record_no > 0 AND len(fields) = len(header)
), counts AS (
    SELECT artifact_id, count(*) AS n_raw, count(*) FILTER (v[1] BETWEEN 10 AND 350) AS n_priced,
        count(*) FILTER (v[1] BETWEEN 10 AND 350
            AND v[2] BETWEEN -74.25 AND -73.5 AND v[3] BETWEEN 40.5 AND 41) AS n_clean
    FROM numbers GROUP BY artifact_id
)
SELECT dataset_name, version_no,
    CASE WHEN ok THEN 'ok' WHEN NOT ok THEN 'missing_columns' ELSE 'no_csv' END AS status,
    if(ok, coalesce(n_raw, 0), NULL) AS rows_raw,
    if(ok, coalesce(n_priced, 0), NULL) AS rows_price_filtered,
    if(ok, coalesce(n_clean, 0), NULL) AS rows_bbox_filtered
FROM dataset_versions LEFT JOIN usable USING (artifact_id) LEFT JOIN counts USING (artifact_id)
WHERE kind = 'raw_data'
QUALIFY row_number() OVER (
    PARTITION BY dataset_name ORDER BY version_no DESC, artifact_id DESC) = 1
