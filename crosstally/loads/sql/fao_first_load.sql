SELECT * EXCLUDE (file_id)
FROM {fao_transform}
QUALIFY row_number() OVER (PARTITION BY area_code, item_code, year ORDER BY upload_timestamp_utc DESC, file_id DESC) = 1
