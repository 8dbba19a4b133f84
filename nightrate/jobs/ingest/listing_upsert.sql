SELECT * EXCLUDE (received_at) FROM listing_drops
QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_date DESC, received_at DESC) = 1
UNION ALL
SELECT *, NULL FROM listings ANTI JOIN listing_drops USING (id)
