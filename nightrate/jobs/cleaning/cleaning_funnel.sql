SELECT drop_date, count(*) AS rows_raw, count(*) FILTER (priced) AS rows_price_filtered,
    count(*) FILTER (priced AND placed) AS rows_bbox_filtered,
    min(price) FILTER (priced AND placed) AS lowest_price,
    max(price) FILTER (priced AND placed) AS highest_price
FROM (
    SELECT *, price BETWEEN 10 AND 350 AS priced,
        longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41 AS placed
    FROM listing_drops)
GROUP BY drop_date
