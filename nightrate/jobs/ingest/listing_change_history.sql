WITH states AS (
    SELECT * EXCLUDE (received_at) FROM listing_drops
    QUALIFY row_number() OVER (PARTITION BY id, drop_date ORDER BY received_at DESC) = 1
), compared AS (
    SELECT *, row_number() OVER weeks = 1 AS is_first, if(is_first, [], [x FOR x IN [
        if(name IS DISTINCT FROM lag(name) OVER weeks, 'name', NULL),
        if(host_id IS DISTINCT FROM lag(host_id) OVER weeks, 'host_id', NULL),
        if(host_name IS DISTINCT FROM lag(host_name) OVER weeks, 'host_name', NULL),
        if(neighbourhood_group IS DISTINCT FROM lag(neighbourhood_group) OVER weeks,
            'neighbourhood_group', NULL),
        if(neighbourhood IS DISTINCT FROM lag(neighbourhood) OVER weeks, 'neighbourhood', NULL),
        if(latitude IS DISTINCT FROM lag(latitude) OVER weeks, 'latitude', NULL),
        if(longitude IS DISTINCT FROM lag(longitude) OVER weeks, 'longitude', NULL),
        if(room_type IS DISTINCT FROM lag(room_type) OVER weeks, 'room_type', NULL),
        if(price IS DISTINCT FROM lag(price) OVER weeks, 'price', NULL),
        if(minimum_nights IS DISTINCT FROM lag(minimum_nights) OVER weeks,
            'minimum_nights', NULL),
        if(number_of_reviews IS DISTINCT FROM lag(number_of_reviews) OVER weeks,
            'number_of_reviews', NULL),
        if(last_review IS DISTINCT FROM lag(last_review) OVER weeks, 'last_review', NULL),
        if(reviews_per_month IS DISTINCT FROM lag(reviews_per_month) OVER weeks,
            'reviews_per_month', NULL),
        if(calculated_host_listings_count IS DISTINCT
            FROM lag(calculated_host_listings_count) OVER weeks,
            'calculated_host_listings_count', NULL),
        if(availability_365 IS DISTINCT FROM lag(availability_365) OVER weeks,
            'availability_365', NULL)
    ] IF x IS NOT NULL]) AS changed_columns
    FROM states WINDOW weeks AS (PARTITION BY id ORDER BY drop_date)
), periods AS (
    SELECT *, drop_date AS valid_from,
        lead(drop_date) OVER (PARTITION BY id ORDER BY drop_date) AS valid_to
    FROM compared WHERE is_first OR changed_columns <> []
)
SELECT * EXCLUDE (drop_date, is_first, changed_columns), (
    SELECT count(*)::INTEGER FROM states
    WHERE states.id = periods.id AND states.drop_date >= valid_from
        AND (valid_to IS NULL OR states.drop_date < valid_to)) AS n_weeks, changed_columns
FROM periods
