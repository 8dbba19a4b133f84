SELECT * EXCLUDE (received_at, markers) REPLACE (
    if(name IN markers, NULL, name) AS name,
    if(host_name IN markers, NULL, host_name) AS host_name,
    if(neighbourhood_group IN markers, NULL, neighbourhood_group) AS neighbourhood_group,
    if(neighbourhood IN markers, NULL, neighbourhood) AS neighbourhood,
    if(room_type IN markers, NULL, room_type) AS room_type,
    if(last_review IN markers, NULL, last_review) AS last_review,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(price), NULL, price) AS price,
    if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month)
FROM (
    SELECT *, ['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'] AS markers
    FROM listing_drops)
