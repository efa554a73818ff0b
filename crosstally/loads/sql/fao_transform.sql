SELECT file_id, area_code, item_code, year, unit, value, flag, note, upload_timestamp_utc
FROM {fao_accepted_rows}
JOIN (SELECT file_id, max(uploaded_at) AS upload_timestamp_utc FROM fao_rows GROUP BY file_id) USING (file_id)
