WITH RECURSIVE traced AS (
    SELECT artifact_id, if(parent_id IS NULL, 'complete', 'broken') AS status,
        artifact_id AS origin_id, kind AS origin_kind, 0 AS n_links
    FROM dataset_versions
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT artifact_id FROM dataset_versions)
    UNION ALL
    SELECT child.artifact_id, status, origin_id, origin_kind, n_links + 1
    FROM dataset_versions AS child JOIN traced ON child.parent_id = traced.artifact_id
), tags AS (
    SELECT run_id, started_at, string_split(input_tag, ':')[1] AS name,
        if(':' IN input_tag, input_tag[strpos(input_tag, ':') + 1:], 'latest') AS wanted
    FROM training_runs
), inputs AS (
    SELECT run_id, artifact_id, if(artifact_id IS NULL, 'no_dataset', 'cycle') AS dead_end
    FROM tags LEFT JOIN dataset_versions ON dataset_name = name AND created_at <= started_at AND (
        wanted = 'latest'
        OR wanted SIMILAR TO 'v[0-9]+' AND version_no = try_cast(wanted[2:] AS INTEGER))
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY version_no DESC, artifact_id DESC) = 1
)
SELECT model_name, model_version, stage, coalesce(status, dead_end, 'no_run') AS status,
    artifact_id, origin_id, n_links
FROM model_versions LEFT JOIN inputs USING (run_id) LEFT JOIN traced USING (artifact_id)
