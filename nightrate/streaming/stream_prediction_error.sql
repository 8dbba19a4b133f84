SELECT model_name, model_version, make_timestamp(epoch_us(scored_at))::DATE AS scored_day,
    count(*) AS n_pairs, avg(abs(prediction - price)) AS mae,
    sqrt(avg((prediction - price) ** 2)) AS rmse
FROM (SELECT DISTINCT * FROM prediction_log) JOIN listings USING (id)
WHERE isfinite(prediction) AND price BETWEEN 10 AND 350 GROUP BY ALL
