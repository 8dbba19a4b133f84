SELECT drop_date, column_name, category, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER histogram AS share,
    row_number() OVER (histogram ORDER BY category)::INTEGER AS sort_no
FROM listing_drops
UNPIVOT (category FOR column_name IN (neighbourhood_group, neighbourhood, room_type))
GROUP BY drop_date, column_name, category
WINDOW histogram AS (PARTITION BY drop_date, column_name)
