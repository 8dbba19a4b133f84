WITH counts AS (
    SELECT drop_date, neighbourhood_group AS name, count(*) AS n_raw,
        count(*) FILTER (price BETWEEN 10 AND 350
            AND longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41) AS n_clean,
        count(*) FILTER (price BETWEEN 10 AND 350 AND
            (longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41.2) IS NOT TRUE
        ) AS n_outside
    FROM listing_drops GROUP BY drop_date, neighbourhood_group
), shares AS (
    SELECT *, n_clean / sum(n_clean) OVER week AS p, n_raw / sum(n_raw) OVER week AS q
    FROM counts WINDOW week AS (PARTITION BY drop_date, name IS NULL)
), weeks AS (
    SELECT drop_date,
        list(name ORDER BY name) FILTER (n_clean > 0) IS NOT DISTINCT FROM
            ['Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island'] AS groups_ok,
        sum(if(n_clean > 0 AND name IS NOT NULL, p * log2(p / q), NULL)) AS kl,
        sum(n_clean) / sum(n_raw) AS row_ratio, sum(n_outside)::BIGINT AS n_outside
    FROM shares GROUP BY drop_date
)
SELECT drop_date, groups_ok, kl, row_ratio,
    coalesce(groups_ok AND kl < 0.2 AND row_ratio BETWEEN 0.5 AND 1.5, false) AS passed,
    n_outside AS n_outside_without_box
FROM weeks
