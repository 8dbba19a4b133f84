WITH usual AS (
    SELECT host_id AS owner, room_type AS usual_room_type
    FROM listing_drops WHERE room_type IS NOT NULL GROUP BY host_id, room_type
    QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY count(*) DESC, room_type) = 1
)
SELECT host_id, count(*) AS n_rows, count(DISTINCT id) AS n_listings,
    count(*) FILTER ((price BETWEEN 10 AND 350) IS NOT TRUE) AS n_bad_price,
    min(price) FILTER (isfinite(price)) AS min_price,
    median(price) FILTER (isfinite(price)) AS median_price,
    max(price) FILTER (isfinite(price)) AS max_price, usual_room_type
FROM listing_drops LEFT JOIN usual ON host_id IS NOT DISTINCT FROM owner
GROUP BY host_id, usual_room_type
