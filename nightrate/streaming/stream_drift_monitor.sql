WITH known AS (
    SELECT unnest(['Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island']) AS known_group
), arrivals AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM listing_drops LEFT JOIN known ON neighbourhood_group = known_group
), day_mix AS (
    SELECT received_day, known_group,
        count(*) / sum(count(*)) OVER (PARTITION BY received_day) AS p
    FROM arrivals WHERE known_group IS NOT NULL GROUP BY received_day, known_group
), snapshot_mix AS (
    SELECT known_group, count(*) / sum(count(*)) OVER () AS q
    FROM listings JOIN known ON neighbourhood_group = known_group GROUP BY known_group
), drift AS (
    SELECT received_day, sum(p * coalesce(log2(p / q), 'infinity')) AS kl
    FROM day_mix LEFT JOIN snapshot_mix USING (known_group) GROUP BY received_day
)
SELECT received_day, count(*) AS n_rows,
    count(*) FILTER ((price BETWEEN 10 AND 350) IS NOT TRUE) AS n_bad_price,
    count(*) FILTER (
        (longitude BETWEEN -74.25 AND -73.5 AND latitude BETWEEN 40.5 AND 41.2) IS NOT TRUE
    ) AS n_outside,
    count(*) - count(known_group) AS n_unknown_group, kl, (kl < 0.2) IS NOT TRUE AS drifted
FROM arrivals LEFT JOIN drift USING (received_day) GROUP BY received_day, kl
