WITH cells AS (
    FROM (
        SELECT *, drop_date::VARCHAR AS source FROM listing_drops
        UNION ALL BY NAME
        SELECT *, 'snapshot' AS source FROM listings)
    UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (neighbourhood_group, neighbourhood, room_type))
), sizes AS (
    SELECT source, drop_date, column_name, count(*) AS n FROM cells GROUP BY ALL
), shares AS (
    SELECT source, column_name, category,
        count(*) / sum(count(*)) OVER (PARTITION BY source, column_name) AS share
    FROM cells WHERE category IS NOT NULL GROUP BY source, column_name, category
), comparisons AS (
    SELECT *, 'snapshot' AS baseline, 'snapshot' AS other FROM sizes WHERE drop_date IS NOT NULL
    UNION ALL
    SELECT *, 'previous', lag(source) OVER (PARTITION BY column_name ORDER BY drop_date) AS other
    FROM sizes WHERE drop_date IS NOT NULL QUALIFY other IS NOT NULL
), measured AS (
    SELECT c.drop_date, baseline, c.column_name,
        sum(p.share * coalesce(log2(p.share / q.share), 'infinity')) AS kl,
        count(p.share) - count(q.share) AS n_new, max(c.n / base.n) AS row_ratio
    FROM comparisons AS c
    LEFT JOIN sizes AS base ON base.source = c.other AND base.column_name = c.column_name
    LEFT JOIN shares AS p ON p.source = c.source AND p.column_name = c.column_name
    LEFT JOIN shares AS q
        ON q.source = c.other AND q.column_name = c.column_name AND q.category = p.category
    GROUP BY ALL
)
SELECT drop_date, baseline, column_name, kl, n_new, coalesce(kl < 0.2, false) AS drift_ok,
    row_ratio, coalesce(row_ratio BETWEEN 0.5 AND 1.5, false) AS size_ok
FROM measured
