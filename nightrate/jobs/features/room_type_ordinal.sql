WITH codes AS (
    SELECT room_type, (row_number() OVER (ORDER BY room_type) - 1)::INTEGER AS room_code
    FROM listings WHERE room_type IS NOT NULL GROUP BY room_type
)
SELECT id, drop_date, room_type, room_code,
    CASE WHEN room_type IS NULL THEN 'missing' WHEN room_code IS NULL THEN 'unseen' ELSE 'ok' END
        AS status
FROM listing_drops LEFT JOIN codes USING (room_type)
