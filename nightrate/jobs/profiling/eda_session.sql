WITH phases AS (
    SELECT 'raw' AS phase, * FROM listings
    UNION ALL
    SELECT 'fixed', * REPLACE (
        if(last_review SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND last_review >= '0001',
            try_cast(last_review AS DATE), NULL)::VARCHAR AS last_review)
    FROM listings WHERE price BETWEEN 10 AND 350
), counted AS (
    SELECT phase, count(id) AS n_rows, [
        ('id', 'bigint', count(id)),
        ('name', 'string', count(name)),
        ('host_id', 'bigint', count(host_id)),
        ('host_name', 'string', count(host_name)),
        ('neighbourhood_group', 'string', count(neighbourhood_group)),
        ('neighbourhood', 'string', count(neighbourhood)),
        ('latitude', 'double', count(latitude)
            FILTER (NOT isnan(latitude))),
        ('longitude', 'double', count(longitude)
            FILTER (NOT isnan(longitude))),
        ('room_type', 'string', count(room_type)),
        ('price', 'double', count(price)
            FILTER (NOT isnan(price))),
        ('minimum_nights', 'int', count(minimum_nights)),
        ('number_of_reviews', 'int', count(number_of_reviews)),
        ('last_review', 'string', count(last_review)),
        ('reviews_per_month', 'double', count(reviews_per_month)
            FILTER (NOT isnan(reviews_per_month))),
        ('calculated_host_listings_count', 'int', count(calculated_host_listings_count)),
        ('availability_365', 'int', count(availability_365))] AS info
    FROM (VALUES ('raw'), ('fixed')) AS both_phases(phase) LEFT JOIN phases USING (phase)
    GROUP BY phase
)
SELECT phase, item[1] AS column_name, column_no::INTEGER AS column_no,
    if(phase = 'fixed' AND item[1] = 'last_review', 'date', item[2]) AS data_type,
    n_rows, item[3] AS n_present
FROM (SELECT *, unnest(info) AS item, generate_subscripts(info, 1) AS column_no FROM counted)
