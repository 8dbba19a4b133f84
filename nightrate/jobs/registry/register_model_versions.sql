WITH newest_live AS (
    FROM model_versions WHERE stage IN ('None', 'Staging', 'Production')
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)
), last_runs AS (
    SELECT *, [p FOR p IN artifact_paths IF starts_with(p, 'random_forest_model_')][1] AS folder
    FROM training_runs WHERE run_status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY started_at DESC, run_id DESC) = 1
), decided AS (
    SELECT model_name, r.run_id, folder, CASE
        WHEN rf_config IS NULL THEN 'no_config'
        WHEN r.run_id = newest_live.run_id THEN 'same_run'
        WHEN folder IS NULL THEN 'no_model' ELSE 'registered' END AS outcome,
        (SELECT coalesce(max(model_version) + 1, 1) FROM model_versions AS v
            WHERE v.model_name = r.model_name) AS next_version
    FROM last_runs AS r LEFT JOIN newest_live USING (model_name)
)
SELECT model_name, run_id, outcome,
    if(outcome = 'registered', next_version, NULL) AS model_version,
    if(outcome = 'registered', 'runs:/' || run_id || '/' || folder, NULL) AS source_uri,
    if(outcome = 'registered', 'models:/' || model_name || '/' || next_version, NULL) AS model_uri
FROM decided
