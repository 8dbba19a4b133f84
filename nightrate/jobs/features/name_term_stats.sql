WITH occurrences AS (
    -- lower() alone lacks Unicode's rules for a dotted capital I and for a final sigma.
    SELECT row_number() OVER () AS document,
        unnest(regexp_extract_all(lower(regexp_replace(replace(name, 'İ', 'i' || chr(775)),
            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\pL\pN_]{2,}')) AS term
    FROM listing_drops
)
SELECT term, count(*) AS n_occurrences, count(DISTINCT document) AS n_documents,
    ln((1 + (SELECT count(*) FROM listing_drops)) / (1 + n_documents)) + 1 AS idf,
    row_number() OVER (ORDER BY count(*) DESC, term) <= 5 AS in_vocabulary
FROM occurrences ANTI JOIN stop_words ON term = word GROUP BY term
