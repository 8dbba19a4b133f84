WITH RECURSIVE traced AS (
    SELECT artifact_id, if(parent_id IS NULL, 'complete', 'broken') AS status,
        artifact_id AS origin_id, kind AS origin_kind, 0 AS n_links
    FROM dataset_versions
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT artifact_id FROM dataset_versions)
    UNION ALL
    SELECT child.artifact_id, status, origin_id, origin_kind, n_links + 1
    FROM dataset_versions AS child JOIN traced ON child.parent_id = traced.artifact_id
)
SELECT artifact_id, coalesce(status, 'cycle') AS status, origin_id, origin_kind, n_links
FROM dataset_versions LEFT JOIN traced USING (artifact_id)
