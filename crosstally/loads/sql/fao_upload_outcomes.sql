WITH fao_rows AS {fao_uploads_as_archive},
readable AS (SELECT upload_id, max(line_no) AS records FROM {fao_csv_lines} GROUP BY upload_id),
transformed AS (
    SELECT file_id AS upload_id, count(*) AS table_rows, count(DISTINCT (area_code, item_code, year)) AS table_keys
    FROM {fao_candidate_rows}
    GROUP BY file_id
)
SELECT
    upload_id,
    file_name,
    deliveries,
    coalesce(records, 0) AS lines_read,
    CASE
        WHEN records IS NULL THEN 'unreadable'
        WHEN table_rows > table_keys THEN 'repeated_key'
        WHEN table_rows IS NULL THEN 'empty'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', table_rows, 0) AS rows_loaded,
    upload_id IN (SELECT file_id FROM {fao_unit_warnings}) AS unit_warning
FROM (SELECT upload_id, file_name, count(*) AS deliveries FROM fao_uploads GROUP BY ALL)
LEFT JOIN readable USING (upload_id)
LEFT JOIN transformed USING (upload_id)
