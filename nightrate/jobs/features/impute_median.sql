SELECT id, drop_date,
    coalesce(minimum_nights, (SELECT median(minimum_nights) FROM listings)) AS minimum_nights,
    coalesce(number_of_reviews, (SELECT median(number_of_reviews) FROM listings))
        AS number_of_reviews
FROM listing_drops
