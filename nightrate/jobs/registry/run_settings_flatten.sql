WITH runs AS (
    SELECT *, json_extract_string(if(json_valid(rf_config), rf_config, NULL),
            ['$.n_estimators', '$.max_depth', '$.max_features']) AS v,
        ['download', 'basic_cleaning', 'segregate', 'data_check', 'train_random_forest',
            'register_model', 'test_regression_model'] AS stages
    FROM training_runs
)
SELECT run_id,
    if(v[1] SIMILAR TO '[+-]?[0-9]+', try_cast(v[1] AS INTEGER), NULL) AS n_estimators,
    if(v[2] SIMILAR TO '[+-]?[0-9]+', try_cast(v[2] AS INTEGER), NULL) AS max_depth,
    if(v[3] SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
        AND isfinite(try_cast(v[3] AS DOUBLE)), try_cast(v[3] AS DOUBLE), NULL) AS max_features,
    lower(coalesce(stratify_by, 'none')) <> 'none' AS stratified,
    coalesce(array_to_string(if(coalesce(steps, 'all') = 'all', stages[:6],
        [stage FOR stage IN stages IF stage IN string_split(steps, ',')]), ','), '')
        AS active_steps,
    strftime(make_timestamp(epoch_us(started_at)), '%Y%m%d_%H%M%S') AS started_label
FROM runs
