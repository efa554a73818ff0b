SELECT
    area_code, item_code, year,
    row_number() OVER in_order AS version,
    file_id,
    value,
    upload_timestamp_utc AS valid_from,
    lead(upload_timestamp_utc) OVER in_order AS valid_to,
    value - lag(value) OVER in_order AS revision
FROM {fao_transform}
WINDOW in_order AS (PARTITION BY area_code, item_code, year ORDER BY upload_timestamp_utc, file_id)
