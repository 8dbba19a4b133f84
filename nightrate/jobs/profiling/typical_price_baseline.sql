WITH clean AS (
    FROM listings
    WHERE price BETWEEN 10 AND 350
        AND longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41
), near AS (
    SELECT neighbourhood, room_type, count(*) AS n, median(price) AS typical FROM clean GROUP BY ALL
), alike AS (
    SELECT room_type, count(*) AS n, median(price) AS typical FROM clean GROUP BY ALL
)
SELECT id,
    CASE WHEN near.n > 0 THEN 'neighbourhood' WHEN alike.n > 0 THEN 'room_type' ELSE 'all' END
        AS basis,
    coalesce(near.n, alike.n, (SELECT count(*) FROM clean)) AS n_similar,
    coalesce(near.typical, alike.typical, (SELECT median(price) FROM clean)) AS typical_price
FROM listings LEFT JOIN near USING (neighbourhood, room_type) LEFT JOIN alike USING (room_type)
