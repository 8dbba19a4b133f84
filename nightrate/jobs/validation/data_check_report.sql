WITH clean AS (
    FROM listings
    WHERE price BETWEEN 10 AND 350
        AND longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41
), known AS (
    SELECT unnest(['Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island'])
), seen AS (
    SELECT DISTINCT neighbourhood_group FROM clean
), data_mix AS (
    SELECT neighbourhood_group, count(*) / sum(count(*)) OVER () AS p
    FROM clean WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group
), raw_mix AS (
    SELECT neighbourhood_group, count(*) / sum(count(*)) OVER () AS q
    FROM listings WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group
), expected AS (
    SELECT ['id', 'name', 'host_id', 'host_name', 'neighbourhood_group', 'neighbourhood',
        'latitude', 'longitude', 'room_type', 'price', 'minimum_nights', 'number_of_reviews',
        'last_review', 'reviews_per_month', 'calculated_host_listings_count',
        'availability_365'] AS names
), columns_by_position AS (
    SELECT unnest(list(column_name)) AS found, unnest((SELECT names FROM expected)) AS wanted
    FROM (DESCRIBE listings)
), measured(check_name, observed) AS (
    SELECT 'column_names', count(*)::DOUBLE
    FROM columns_by_position WHERE found IS DISTINCT FROM wanted
    UNION ALL
    SELECT 'group_names', count(*)
    FROM ((FROM seen EXCEPT FROM known) UNION ALL (FROM known EXCEPT FROM seen))
    UNION ALL
    SELECT 'boundaries', count(*) FROM clean
    WHERE (longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41.2) IS NOT TRUE
    UNION ALL
    SELECT 'price_range', count(*) FROM clean WHERE (price BETWEEN 10 AND 350) IS NOT TRUE
    UNION ALL
    SELECT 'group_drift', sum(p * log2(p / q))
    FROM data_mix JOIN raw_mix USING (neighbourhood_group)
    UNION ALL
    SELECT 'row_count', (SELECT count(*) FROM clean) / nullif(count(*), 0) FROM listings
)
SELECT check_name, observed, coalesce(CASE check_name
    WHEN 'group_drift' THEN observed < 0.2
    WHEN 'row_count' THEN observed BETWEEN 0.5 AND 1.5
    ELSE observed = 0 END, false) AS passed
FROM measured
