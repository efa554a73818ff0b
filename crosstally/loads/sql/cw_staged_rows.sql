SELECT request_id, id, iso_code3, sector, unit, year, value, received_at AS upload_timestamp_utc
FROM {cw_points} JOIN {cw_resolved_requests} USING (request_id)
WHERE request_id NOT IN (SELECT request_id FROM {cw_page_verdicts} WHERE NOT readable)
    AND COLUMNS(['id', 'iso_code3', 'sector', 'value']) IS NOT NULL
    AND year BETWEEN start_year AND end_year
    AND (coalesce(len(regions), 0) = 0 OR list_contains(regions, iso_code3))
