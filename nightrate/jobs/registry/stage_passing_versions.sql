WITH latest AS (
    FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1
), metrics AS (
    SELECT run_id, max(metric_value) FILTER (metric_name = 'r2') AS r2,
        max(metric_value) FILTER (metric_name = 'mae') AS mae
    FROM latest WHERE isfinite(metric_value) GROUP BY run_id
), newest_live AS (
    FROM model_versions WHERE stage IN ('None', 'Staging', 'Production')
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)
), staged AS (
    SELECT model_name, model_version, 'Staging' AS new_stage
    FROM newest_live JOIN metrics USING (run_id) WHERE stage = 'None' AND r2 >= 0.5 AND mae <= 40
)
SELECT model_name, model_version, stage AS old_stage, coalesce(new_stage, stage) AS new_stage,
    if(model_name IN (SELECT model_name FROM staged), staged.new_stage IS NOT NULL,
        coalesce(list_contains(aliases, 'champion'), false)) AS has_alias
FROM model_versions
LEFT JOIN staged USING (model_name, model_version)
LEFT JOIN model_version_notes USING (model_name, model_version)
