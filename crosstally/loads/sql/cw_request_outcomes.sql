WITH page_counts AS (
    SELECT request_id, count(*) AS fetched, count(*) FILTER (NOT readable) AS broken
    FROM {cw_page_verdicts}
    GROUP BY ALL
),
row_counts AS (
    SELECT request_id, sum(copies)::BIGINT AS sent, count(*) FILTER (copies > 1) AS repeated
    FROM (SELECT request_id, count(*) AS copies FROM {cw_staged_rows} GROUP BY request_id, id, year)
    GROUP BY ALL
)
SELECT
    request_id, start_year, end_year,
    coalesce(fetched, 0) AS pages,
    coalesce(broken, 0) AS unreadable_pages,
    coalesce(sent, 0) AS staged_rows,
    coalesce(repeated, 0) AS repeated_keys,
    CASE
        WHEN broken > 0 THEN 'unreadable'
        WHEN repeated > 0 THEN 'repeated_key'
        WHEN sent > 0 THEN 'loaded'
        ELSE 'empty'
    END AS status
FROM {cw_resolved_requests}
LEFT JOIN page_counts USING (request_id)
LEFT JOIN row_counts USING (request_id)
