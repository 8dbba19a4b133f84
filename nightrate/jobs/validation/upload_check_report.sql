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
), counts AS (
    SELECT artifact_id, if(outcome = 'good', v[5], NULL) AS name, count(*) AS n_raw,
        count(*) FILTER (outcome <> 'good') AS n_bad,
        count(*) FILTER (outcome = 'good' AND try_cast(v[10] AS DOUBLE) BETWEEN 10 AND 350
            AND try_cast(v[8] AS DOUBLE) BETWEEN -74.25 AND -73.5
            AND try_cast(v[7] AS DOUBLE) BETWEEN 40.5 AND 41) AS n_clean
    FROM judged JOIN upload_files USING (file_id) GROUP BY ALL
), shares AS (
    SELECT *, n_clean / sum(n_clean) OVER upload AS p, n_raw / sum(n_raw) OVER upload AS q
    FROM counts WINDOW upload AS (PARTITION BY artifact_id, name IS NULL)
), uploads AS (
    SELECT artifact_id, sum(n_raw)::BIGINT AS rows_raw, sum(n_clean)::BIGINT AS rows_clean,
        sum(n_bad)::BIGINT AS n_bad_records,
        list(name ORDER BY name) FILTER (n_clean > 0) IS NOT DISTINCT FROM
            ['Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island'] AS groups_ok,
        sum(if(n_clean > 0 AND name IS NOT NULL, p * log2(p / q), NULL)) AS kl
    FROM shares GROUP BY artifact_id
), files AS (
    SELECT artifact_id, count(*) FILTER (ends_with(file_name, '.csv')) AS n_csv_files,
        count(*) - n_csv_files AS n_other_files,
        n_csv_files - count(accepted.file_id) AS n_bad_headers
    FROM upload_files LEFT JOIN accepted ON accepted.file_id = upload_files.file_id
    GROUP BY artifact_id
)
SELECT files.*, coalesce(n_bad_records, 0) AS n_bad_records, coalesce(rows_raw, 0) AS rows_raw,
    coalesce(rows_clean, 0) AS rows_clean, n_csv_files > 0 AND n_bad_headers = 0 AS columns_ok,
    coalesce(groups_ok, false) AS groups_ok, kl,
    coalesce(columns_ok AND groups_ok AND kl < 0.2 AND 2 * rows_clean >= rows_raw, false) AS passed
FROM files LEFT JOIN uploads USING (artifact_id)
