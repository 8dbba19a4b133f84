SELECT *, (price BETWEEN 10 AND 350
    AND longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41) IS TRUE AS is_clean
FROM listing_drops
QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_date DESC, received_at DESC) = 1
