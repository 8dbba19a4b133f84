WITH strata AS (
    SELECT drop_date, stratify_by, stratum, count(*) AS c,
        sum(count(*)) OVER (PARTITION BY drop_date, stratify_by) AS n, n - (n + 4) // 5 AS m
    FROM listing_drops
    UNPIVOT INCLUDE NULLS (stratum FOR stratify_by IN (neighbourhood_group, neighbourhood))
    GROUP BY drop_date, stratify_by, stratum
)
SELECT drop_date, stratify_by, stratum, c AS n_rows,
    (c * m // n + (row_number() OVER (plan ORDER BY c * m % n DESC, stratum NULLS FIRST)
        <= m - sum(c * m // n) OVER plan)::INTEGER)::BIGINT AS n_trainval,
    c - n_trainval AS n_test,
    min(c) OVER plan >= 2 AND least(m, n - m) >= count(*) OVER plan AS splittable
FROM strata WINDOW plan AS (PARTITION BY drop_date, stratify_by)
