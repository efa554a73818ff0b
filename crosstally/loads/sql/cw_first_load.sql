SELECT
    id,
    first(iso_code3 ORDER BY upload_timestamp_utc, request_id) AS iso_code3,
    first(sector ORDER BY upload_timestamp_utc, request_id) AS sector,
    last(unit ORDER BY upload_timestamp_utc, request_id) AS unit,
    year,
    last(value ORDER BY upload_timestamp_utc, request_id) AS value,
    max(upload_timestamp_utc) AS upload_timestamp_utc
FROM {cw_accepted_rows}
GROUP BY id, year
