WITH occurrences AS (
    -- lower() alone lacks Unicode's rules for a dotted capital I and for a final sigma.
    SELECT id,
        unnest(regexp_extract_all(lower(regexp_replace(replace(name, 'İ', 'i' || chr(775)),
            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\pL\pN_]{2,}')) AS term
    FROM listings
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM listings)) / (1 + count(DISTINCT id))) + 1 AS idf
    FROM occurrences ANTI JOIN stop_words ON term = word
    GROUP BY term ORDER BY count(*) DESC, term LIMIT 5
), raw_weights AS (
    SELECT id, term, sum(idf) AS raw FROM occurrences JOIN vocabulary USING (term) GROUP BY ALL
)
SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM raw_weights
