WITH kept AS (
    FROM prediction_log WHERE isfinite(prediction)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, model_version, id ORDER BY scored_at DESC, prediction DESC) = 1
), pairs AS (
    SELECT *, abs(prediction - price) AS error
    FROM kept JOIN listings USING (id) WHERE price BETWEEN 10 AND 350
), contests AS (
    SELECT model_name, max(model_version) FILTER (stage = 'Staging') AS staging_version,
        max(model_version) FILTER (stage = 'Production') AS production_version
    FROM model_versions GROUP BY model_name
), duels AS (
    SELECT c.model_name, s.error AS staging_error, p.error AS production_error
    FROM contests AS c
    JOIN pairs AS s ON s.model_name = c.model_name AND s.model_version = staging_version
    JOIN pairs AS p
        ON p.model_name = c.model_name AND p.model_version = production_version AND p.id = s.id
)
SELECT model_name, staging_version, production_version, count(staging_error) AS n_common,
    avg(staging_error) AS staging_mae, avg(production_error) AS production_mae,
    count(*) FILTER (staging_error < production_error) AS n_staging_closer
FROM contests LEFT JOIN duels USING (model_name)
WHERE staging_version IS NOT NULL AND production_version IS NOT NULL GROUP BY ALL
