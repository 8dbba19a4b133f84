WITH clean AS (
    FROM listings
    WHERE price BETWEEN 10 AND 350
        AND longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41
), fitted AS (
    SELECT *,
        (SELECT list_sort(list(DISTINCT neighbourhood_group), 'ASC', 'NULLS LAST') FROM clean)
            AS group_names,
        (SELECT list_sort(list(DISTINCT room_type), 'ASC', 'NULLS LAST') FROM clean) AS room_names
    FROM listing_drops
)
SELECT id, drop_date,
    [(x IS NOT DISTINCT FROM neighbourhood_group)::INTEGER FOR x IN coalesce(group_names, [])]
        AS group_slots,
    [(x IS NOT DISTINCT FROM room_type)::INTEGER FOR x IN coalesce(room_names, [])] AS room_slots
FROM fitted
