WITH clean AS (
    FROM listings
    WHERE price BETWEEN 10 AND 350
        AND longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41
), fitted_groups AS (
    SELECT neighbourhood_group AS name, count(*) AS n
    FROM clean WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group
), filled AS (
    SELECT id, drop_date, (SELECT list(name ORDER BY name) FROM fitted_groups) AS names,
        coalesce(neighbourhood_group, (SELECT first(name ORDER BY n DESC, name) FROM fitted_groups))
            AS filled_group
    FROM listing_drops
)
SELECT id, drop_date, filled_group,
    if(filled_group IN names, [(x = filled_group)::INTEGER FOR x IN names], NULL) AS slots,
    if(filled_group IN names, 'ok', 'unseen') AS status
FROM filled
