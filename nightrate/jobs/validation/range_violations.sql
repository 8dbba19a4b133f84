SELECT id, drop_date, received_at, 'boundaries' AS check_name,
    if(NOT isnan(longitude) AND NOT isnan(latitude), 'out_of_range', 'missing') AS reason
FROM listing_drops
WHERE (longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41.2) IS NOT TRUE
UNION
SELECT id, drop_date, received_at, 'price_range', if(NOT isnan(price), 'out_of_range', 'missing')
FROM listing_drops WHERE (price BETWEEN 10 AND 350) IS NOT TRUE
