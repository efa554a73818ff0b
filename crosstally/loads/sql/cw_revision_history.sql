SELECT
    id, year,
    row_number() OVER in_order AS version,
    request_id,
    value,
    upload_timestamp_utc AS valid_from,
    lead(upload_timestamp_utc) OVER in_order AS valid_to,
    value - lag(value) OVER in_order AS revision
FROM {cw_accepted_rows}
WINDOW in_order AS (PARTITION BY id, year ORDER BY upload_timestamp_utc, request_id)
