SELECT * EXCLUDE (host_name, name, last_review)
FROM (FROM listings WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT (isnan(latitude) OR isnan(longitude) OR isnan(reviews_per_month)) AND price < 1000
