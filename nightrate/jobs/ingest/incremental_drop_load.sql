WITH loads AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS load_week, drop_date,
        count(*) AS rows_received, count(DISTINCT delivered) AS rows_stored
    FROM listing_drops AS delivered GROUP BY ALL
)
SELECT *, sum(rows_stored) OVER (PARTITION BY drop_date ORDER BY load_week)::BIGINT AS rows_total
FROM loads
