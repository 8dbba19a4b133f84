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
), headers AS (
    SELECT file_id, coalesce(fields, []) AS header, (SELECT names FROM expected) AS names
    FROM upload_files LEFT JOIN (FROM records WHERE record_no = 0) USING (file_id)
    WHERE ends_with(file_name, '.csv')
)
SELECT file_id, len(header)::INTEGER AS n_columns, header = names AS passed,
    coalesce(array_to_string([x FOR x IN names IF x NOT IN header], ','), '') AS missing_columns,
    coalesce(array_to_string([x FOR x IN header IF x NOT IN names], ','), '') AS extra_columns,
    list_sort([x FOR x IN header IF x IN ('price', 'longitude', 'latitude')])
        = ['latitude', 'longitude', 'price'] AS can_clean
FROM headers
