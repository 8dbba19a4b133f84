WITH tags AS (
    SELECT run_id, started_at, string_split(input_tag, ':')[1] AS name,
        if(':' IN input_tag, input_tag[strpos(input_tag, ':') + 1:], 'latest') AS wanted
    FROM training_runs
)
SELECT run_id, name AS dataset_name, version_no, artifact_id
FROM tags LEFT JOIN dataset_versions ON dataset_name = name AND created_at <= started_at AND (
    wanted = 'latest'
    OR wanted SIMILAR TO 'v[0-9]+' AND version_no = try_cast(wanted[2:] AS INTEGER))
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY version_no DESC, artifact_id DESC) = 1
