WITH measures AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS n
    FROM (SELECT ['latitude', 'longitude', 'price', 'minimum_nights', 'number_of_reviews',
        'reviews_per_month', 'calculated_host_listings_count', 'availability_365'] AS names)
), pairs AS (
    SELECT x.name AS column_a, y.name AS column_b, x.n AS i, y.n AS j
    FROM measures x JOIN measures y ON x.n < y.n
), cells AS (
    SELECT column_a, column_b, v[i] AS a, v[j] AS b
    FROM pairs, (
        SELECT [latitude, longitude, price, minimum_nights, number_of_reviews, reviews_per_month,
            calculated_host_listings_count, availability_365] AS v
        FROM listing_drops)
    WHERE isfinite(a) AND isfinite(b)
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY column_a, column_b ORDER BY a)
            + (count(*) OVER (PARTITION BY column_a, column_b, a) - 1) / 2 AS rank_a,
        rank() OVER (PARTITION BY column_a, column_b ORDER BY b)
            + (count(*) OVER (PARTITION BY column_a, column_b, b) - 1) / 2 AS rank_b
    FROM cells
)
SELECT column_a, column_b, count(a) AS n_rows,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson,
    if(min(a) < max(a) AND min(b) < max(b), corr(rank_a, rank_b), NULL) AS spearman
FROM pairs LEFT JOIN ranked USING (column_a, column_b) GROUP BY column_a, column_b
