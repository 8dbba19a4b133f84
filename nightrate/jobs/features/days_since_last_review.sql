WITH reviews AS (
    SELECT id, drop_date, coalesce(
        if(last_review SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND last_review >= '0001',
            try_cast(last_review AS DATE), NULL), DATE '2010-01-01') AS review_date
    FROM (FROM listing_drops UNION ALL BY NAME FROM listings)
)
SELECT *, (max(review_date) OVER (PARTITION BY drop_date) - review_date)::INTEGER AS days_in_batch,
    ((SELECT max(review_date) FROM reviews WHERE drop_date IS NULL) - review_date)::INTEGER
        AS days_fitted
FROM reviews WHERE drop_date IS NOT NULL
