WITH figures AS (
    SELECT 'cw_data' AS table_name, id::VARCHAR AS series, year, value FROM {cw_figures}
    UNION ALL
    SELECT 'fao_data', area_code || '/' || item_code, year, value FROM {fao_figures}
),
largest AS (
    SELECT table_name, series, year, first(value ORDER BY abs(value) DESC, value DESC) AS value
    FROM figures
    WHERE value <> 0
    GROUP BY ALL
),
placed AS (
    SELECT table_name, series, year, lag(value) OVER years AS previous_value, value, lead(value) OVER years AS next_value
    FROM largest
    WINDOW years AS (PARTITION BY table_name, series ORDER BY year)
)
SELECT *, 'spike' AS kind FROM placed WHERE abs(value) > 10 * abs(previous_value) AND abs(value) > 10 * abs(next_value)
UNION ALL
SELECT *, 'dip' FROM placed WHERE 10 * abs(value) < abs(previous_value) AND 10 * abs(value) < abs(next_value)
