SELECT
    table_name, series, year,
    count(*) AS copies,
    min(value) FILTER (NOT isnan(value)) AS min_value,
    max(value) FILTER (NOT isnan(value)) AS max_value,
    count(DISTINCT coalesce(value, 'NaN'::DOUBLE)) > 1 AS conflicting
FROM (
    SELECT 'cw_data', id::VARCHAR, year, value FROM cw_data
    UNION ALL
    SELECT 'fao_data', concat(area_code, '/', item_code), year, value FROM fao_data
) AS stored (table_name, series, year, value)
GROUP BY ALL
HAVING count(*) > 1
