WITH latest AS (
    FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1
), metrics AS (
    SELECT run_id, max(metric_value) FILTER (metric_name = 'r2') AS r2,
        max(metric_value) FILTER (metric_name = 'mae') AS mae
    FROM latest WHERE isfinite(metric_value) GROUP BY run_id
)
SELECT model_name, count(*) OVER model AS n_candidates, run_id, mae, r2, rf_config
FROM training_runs JOIN metrics USING (run_id)
WHERE run_status = 'FINISHED' AND mae IS NOT NULL AND r2 IS NOT NULL
WINDOW model AS (PARTITION BY model_name)
QUALIFY row_number() OVER (model ORDER BY mae, r2 DESC, run_id) = 1
