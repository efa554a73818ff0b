-- The records of the readable pages, with their yearly figures as JSON values.
SELECT
    page_id,
    request_id,
    record_no,
    (record ->> 'id')::BIGINT AS id,
    record ->> 'iso_code3' AS iso_code3,
    record ->> 'country' AS country,
    record ->> 'data_source' AS data_source,
    record ->> 'sector' AS sector,
    record ->> 'gas' AS gas,
    record ->> 'unit' AS unit,
    json_extract(record, '$.emissions[*]') AS emissions
FROM (
    SELECT page_id, request_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM {cw_page_verdicts}
    WHERE readable
)
