WITH clean AS (
    FROM listings
    WHERE price BETWEEN 10 AND 350
        AND longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41
), fitted_groups AS (
    SELECT neighbourhood_group AS name, count(*) AS n
    FROM clean WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group
), occurrences AS (
    -- lower() alone lacks Unicode's rules for a dotted capital I and for a final sigma.
    SELECT id,
        unnest(regexp_extract_all(lower(regexp_replace(replace(name, 'İ', 'i' || chr(775)),
            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\pL\pN_]{2,}')) AS term
    FROM clean
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM clean)) / (1 + count(DISTINCT id))) + 1 AS idf
    FROM occurrences ANTI JOIN stop_words ON term = word
    GROUP BY term ORDER BY count(*) DESC, term LIMIT 5
), fitted AS (
    SELECT *,
        (SELECT coalesce(list_sort(list_distinct(list(room_type))), []) FROM clean) AS room_names,
        (SELECT coalesce(list(name ORDER BY name), []) FROM fitted_groups) AS group_names,
        (SELECT first(name ORDER BY n DESC, name) FROM fitted_groups) AS commonest,
        (SELECT list(vocabulary ORDER BY term) FROM vocabulary) AS entries,
        regexp_extract_all(lower(regexp_replace(replace(name, 'İ', 'i' || chr(775)),
            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\pL\pN_]{2,}') AS terms,
        coalesce(if(last_review SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND last_review >= '0001',
            try_cast(last_review AS DATE), NULL), DATE '2010-01-01') AS review_date
    FROM clean
), weighed AS (
    SELECT *, [len([t FOR t IN terms IF t = e.term]) * e.idf FOR e IN entries] AS raw FROM fitted
), scaled AS (
    SELECT *, [w / nullif(sqrt(list_sum([v * v FOR v IN raw])), 0) FOR w IN raw] AS weights
    FROM weighed
)
SELECT id,
    (list_position(room_names, room_type) - 1)::INTEGER AS room_code,
    if(neighbourhood_group NOT IN group_names, NULL,
        [(x = coalesce(neighbourhood_group, commonest))::INTEGER FOR x IN group_names])
        AS group_slots,
    coalesce(minimum_nights, 0)::DOUBLE AS minimum_nights,
    coalesce(number_of_reviews, 0)::DOUBLE AS number_of_reviews,
    if(NOT isnan(reviews_per_month), reviews_per_month, 0) AS reviews_per_month,
    coalesce(calculated_host_listings_count, 0)::DOUBLE AS calculated_host_listings_count,
    coalesce(availability_365, 0)::DOUBLE AS availability_365,
    if(NOT isnan(longitude), longitude, 0) AS longitude,
    if(NOT isnan(latitude), latitude, 0) AS latitude,
    (max(review_date) OVER () - review_date)::INTEGER AS review_days,
    coalesce(weights[1], 0) AS tfidf_1, coalesce(weights[2], 0) AS tfidf_2,
    coalesce(weights[3], 0) AS tfidf_3, coalesce(weights[4], 0) AS tfidf_4,
    coalesce(weights[5], 0) AS tfidf_5
FROM scaled
