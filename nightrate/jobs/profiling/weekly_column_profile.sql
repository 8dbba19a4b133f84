WITH cells AS (
    SELECT drop_date, column_name, if(isfinite(cell), cell, NULL) AS x
    FROM listing_drops UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        latitude, longitude, price, minimum_nights, number_of_reviews, reviews_per_month,
        calculated_host_listings_count, availability_365))
)
SELECT drop_date, column_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, median(x) AS p50,
    max(x) AS max_value
FROM cells GROUP BY drop_date, column_name
