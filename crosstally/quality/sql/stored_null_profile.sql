WITH cw AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (value))), count(*) FILTER (NOT isnan(value)) AS value
    FROM cw_data
),
fao AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (value))), count(*) FILTER (NOT isnan(value)) AS value
    FROM fao_data
),
counted AS (
    SELECT 'cw_data' AS table_name, column_name IN ('id', 'iso_code3', 'sector', 'year', 'value') AS required, *
    FROM (UNPIVOT cw ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'fao_data', column_name IN ('area_code', 'item_code', 'year'), *
    FROM (UNPIVOT fao ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
)
SELECT
    table_name, column_name, required, row_count,
    row_count - filled AS null_count,
    if(required AND null_count > 0, 'NOT OK', 'OK') AS status
FROM counted
