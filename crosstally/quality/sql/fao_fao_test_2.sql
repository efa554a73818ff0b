WITH figures AS (
    SELECT *, fao_category_level = 1 AND fao_category_code IN {agrifood_stages} AS is_stage
    FROM {fao_figures}
    WHERE m49_code IS NOT NULL
)
SELECT
    country_code, year, value AS total_value,
    sum(value) FILTER (is_stage) OVER area AS summarized_value,
    round((total_value - summarized_value)::DECIMAL(38, 7), 2)::DOUBLE AS values_difference,
    CASE WHEN abs(values_difference) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM figures
WINDOW area AS (PARTITION BY area_code, year)
QUALIFY item_code = 6518 AND bool_or(is_stage) OVER area
