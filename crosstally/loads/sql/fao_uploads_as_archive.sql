-- The lines of the readable uploads in the shape of the archive, so that its statements apply to them.
SELECT upload_id AS file_id, * EXCLUDE (upload_id)
FROM {fao_csv_read} JOIN (SELECT DISTINCT upload_id, uploaded_at FROM fao_uploads) USING (upload_id)
