SELECT * FROM listings
WHERE price BETWEEN 10 AND 350
    AND longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41
