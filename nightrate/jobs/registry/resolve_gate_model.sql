WITH notes AS (
    SELECT *, if(json_valid(handoff_json), handoff_json, NULL) AS note FROM training_runs
), addresses AS (
    SELECT run_id, coalesce(
        if(json_type(note, '$.model_uri') = 'VARCHAR', nullif(note ->> '$.model_uri', ''), NULL),
        if(json_type(note, '$.MODEL_URI') = 'VARCHAR', nullif(note ->> '$.MODEL_URI', ''), NULL))
            AS pinned,
        coalesce(pinned, 'models:/' || model_name || '/Staging') AS model_uri,
        if(model_uri LIKE 'models:/%/%',
            regexp_extract(model_uri, '(?s)^models:/(.*)/(.*)$', ['name', 'selector']), NULL)
            AS asked
    FROM notes
)
SELECT a.run_id, model_uri, pinned IS NULL AS used_fallback, model_version, stage
FROM addresses AS a LEFT JOIN model_versions ON model_name = asked.name AND CASE
    WHEN asked.selector SIMILAR TO '[0-9]+' THEN model_version = try_cast(asked.selector AS INTEGER)
    ELSE asked.selector IN ('latest', stage) END
QUALIFY row_number() OVER (PARTITION BY a.run_id ORDER BY model_version DESC) = 1
