WITH sides AS (
    SELECT id, drop_date = max(drop_date) OVER () AS is_test FROM listing_drops
), test AS (SELECT id FROM sides WHERE is_test),
trainval AS (SELECT id FROM sides WHERE NOT is_test),
counts AS (
    SELECT (SELECT count(DISTINCT id) FROM listings) AS n_whole,
        (SELECT count(DISTINCT id) FROM trainval) AS n_trainval,
        (SELECT count(DISTINCT id) FROM test) AS n_test,
        (SELECT count(*) FROM (FROM trainval INTERSECT FROM test)) AS n_overlap,
        (SELECT count(DISTINCT id) FROM listings ANTI JOIN sides USING (id)) AS n_lost,
        (SELECT count(DISTINCT id) FROM sides ANTI JOIN listings USING (id)) AS n_foreign,
        (SELECT count(DISTINCT id)
            FROM (SELECT id FROM sides GROUP BY id, is_test HAVING count(*) > 1)) AS n_repeated
)
SELECT *, n_overlap + n_lost + n_foreign + n_repeated = 0 AS passed FROM counts
