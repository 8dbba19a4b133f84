SELECT *, if(isfinite(reviews_per_month), reviews_per_month * 12, 0) AS reviews_per_year,
    (availability_365 > 0) IS TRUE AS is_available
FROM listings
