WITH latest AS (
    FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1
), metrics AS (
    SELECT run_id, max(metric_value) FILTER (metric_name = 'r2') AS r2,
        max(metric_value) FILTER (metric_name = 'mae') AS mae,
        max(metric_value) FILTER (metric_name = 'rmse') AS rmse
    FROM latest WHERE isfinite(metric_value) GROUP BY run_id
)
SELECT run_id, r2, mae, rmse, CASE
    WHEN r2 IS NULL OR mae IS NULL THEN 'no_metrics'
    WHEN r2 < 0.5 AND mae > 40 THEN 'failed_both'
    WHEN r2 < 0.5 THEN 'failed_r2'
    WHEN mae > 40 THEN 'failed_mae' ELSE 'passed' END AS verdict
FROM training_runs LEFT JOIN metrics USING (run_id)
