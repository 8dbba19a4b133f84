WITH wanted AS (
    SELECT drop_date,
        unnest(['Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island']) AS neighbourhood_group
    FROM (SELECT DISTINCT drop_date FROM listing_drops)
)
SELECT drop_date, neighbourhood_group, 'unexpected' AS problem, count(*) AS n_rows
FROM listing_drops ANTI JOIN wanted USING (drop_date, neighbourhood_group) GROUP BY ALL
UNION ALL
SELECT *, 'missing', 0 FROM wanted ANTI JOIN listing_drops USING (drop_date, neighbourhood_group)
