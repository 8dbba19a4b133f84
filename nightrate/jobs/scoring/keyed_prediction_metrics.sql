WITH kept AS (
    FROM prediction_log WHERE isfinite(prediction)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, model_version, id ORDER BY scored_at DESC, prediction DESC) = 1
), pairs AS (
    SELECT *, abs(prediction - price) AS error
    FROM kept JOIN listings USING (id) WHERE price BETWEEN 10 AND 350
), measured AS (
    SELECT model_name, model_version, count(*) AS n_pairs,
        if(min(price) = max(price), 0, 1 - avg(error ** 2) / var_pop(price)) AS r2,
        avg(error) AS mae, sqrt(avg(error ** 2)) AS rmse
    FROM pairs GROUP BY ALL
)
SELECT model_name, model_version, coalesce(n_pairs, 0) AS n_pairs,
    coalesce(n_kept, 0) - coalesce(n_pairs, 0) AS n_unmatched, r2, mae, rmse,
    (r2 >= 0.5 AND mae <= 40) IS TRUE AS passed
FROM (SELECT DISTINCT model_name, model_version FROM prediction_log)
NATURAL LEFT JOIN (SELECT model_name, model_version, count(*) AS n_kept FROM kept GROUP BY ALL)
NATURAL LEFT JOIN measured
