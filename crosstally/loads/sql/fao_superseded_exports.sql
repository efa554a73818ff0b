SELECT
    file_id,
    count(*) AS rows_loaded,
    count(*) FILTER (valid_to IS NULL) AS rows_in_force,
    rows_in_force = 0 AS superseded
FROM {fao_revision_history}
GROUP BY file_id
