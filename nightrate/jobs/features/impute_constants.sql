SELECT id, coalesce(name, '') AS name, coalesce(last_review, '2010-01-01') AS last_review,
    coalesce(minimum_nights, 0)::DOUBLE AS minimum_nights,
    coalesce(number_of_reviews, 0)::DOUBLE AS number_of_reviews,
    if(NOT isnan(reviews_per_month), reviews_per_month, 0) AS reviews_per_month,
    coalesce(calculated_host_listings_count, 0)::DOUBLE AS calculated_host_listings_count,
    coalesce(availability_365, 0)::DOUBLE AS availability_365,
    if(NOT isnan(longitude), longitude, 0) AS longitude,
    if(NOT isnan(latitude), latitude, 0) AS latitude
FROM listings
