-- Each page with its records as JSON values, and whether all of it has the declared types.
WITH documents AS (
    SELECT page_id, request_id, CASE WHEN json_valid(body) THEN body END::JSON AS page FROM cw_pages
),
pages AS (SELECT *, json_extract(page, '$.data[*]') AS records FROM documents)
SELECT
    page_id,
    request_id,
    records,
    coalesce(json_type(page, '$.data') = 'ARRAY', false)
        AND list_has_all(['OBJECT'], json_type(page, '$.data[*]') || json_type(page, '$.data[*].emissions[*]'))
        AND list_has_all(['ARRAY', 'NULL'], json_type(page, '$.data[*].emissions'))
        AND list_has_all(
            ['BIGINT', 'UBIGINT', 'NULL'],
            json_type(page, '$.data[*].id') || json_type(page, '$.data[*].emissions[*].year'))
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(page, '$.data[*].emissions[*].value'))
        AND list_has_all(
            ['VARCHAR', 'NULL'],
            json_type(page, '$.data[*].iso_code3') || json_type(page, '$.data[*].country')
                || json_type(page, '$.data[*].data_source') || json_type(page, '$.data[*].sector')
                || json_type(page, '$.data[*].gas') || json_type(page, '$.data[*].unit'))
        AS readable
FROM pages
