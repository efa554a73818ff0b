SELECT
    to_timestamp(floor(epoch_us(uploaded_at) / 86400e6) * 86400) AS day_start,
    count(DISTINCT file_id) AS files,
    count(*) AS lines,
    count(*) FILTER (kept) AS kept_lines,
    count(*) FILTER (kept AND unit IS DISTINCT FROM 'kt') AS unit_warnings,
    count(*) FILTER (kept AND coalesce(isnan(value), true)) AS missing_values
FROM (SELECT *, domain_code = 'GT' AND source_code = 3050 AS kept FROM fao_rows)
GROUP BY ALL
