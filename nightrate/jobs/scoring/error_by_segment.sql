WITH kept AS (
    FROM prediction_log WHERE isfinite(prediction)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, model_version, id ORDER BY scored_at DESC, prediction DESC) = 1
), pairs AS (
    SELECT *, abs(prediction - price) AS error
    FROM kept JOIN listings USING (id) WHERE price BETWEEN 10 AND 350
)
SELECT neighbourhood_group, room_type, count(*) AS n_pairs, avg(price) AS mean_price,
    avg(prediction) AS mean_prediction, avg(error) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM pairs JOIN model_versions USING (model_name, model_version)
WHERE stage = 'Production' GROUP BY ALL
