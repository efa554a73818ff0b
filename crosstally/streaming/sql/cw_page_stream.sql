WITH answers AS (
    SELECT request_id, count(*) AS pages
    FROM cw_pages
    GROUP BY request_id
    HAVING max(page_no) >= 1 AND count(DISTINCT page_no) FILTER (page_no >= 1) = max(page_no)
),
sent AS (
    SELECT
        id,
        first(iso_code3 ORDER BY upload_timestamp_utc, request_id) AS iso_code3,
        first(sector ORDER BY upload_timestamp_utc, request_id) AS sector,
        last(unit ORDER BY upload_timestamp_utc, request_id) AS unit,
        year,
        last(value ORDER BY upload_timestamp_utc, request_id) AS value,
        max(upload_timestamp_utc) AS upload_timestamp_utc,
        last(request_id ORDER BY upload_timestamp_utc, request_id) AS request_id,
        last(pages ORDER BY upload_timestamp_utc, request_id) AS pages
    FROM {cw_accepted_rows} JOIN answers USING (request_id)
    GROUP BY id, year
)
SELECT * REPLACE (if(isnan(value), NULL, value) AS value), NULL::BIGINT AS request_id, NULL::BIGINT AS pages
FROM cw_data ANTI JOIN sent USING (id, year)
UNION ALL
SELECT sent.* REPLACE (cw_data.iso_code3 AS iso_code3, cw_data.sector AS sector) FROM cw_data JOIN sent USING (id, year)
UNION ALL
SELECT * FROM sent ANTI JOIN cw_data USING (id, year)
