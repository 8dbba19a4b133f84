WITH cells AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS x
    FROM (SELECT try_cast(COLUMNS(*) AS DOUBLE) FROM listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, host_id,
        latitude, longitude, price, minimum_nights, number_of_reviews, reviews_per_month,
        calculated_host_listings_count, availability_365))
), names AS (
    SELECT column_name FROM (DESCRIBE listings) WHERE column_type <> 'VARCHAR'
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
