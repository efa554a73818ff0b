SELECT
    country_code, year, fao_category_code, value AS total_value,
    sum(value) FILTER (fao_category_level = 2) OVER stage AS summarized_value,
    round((total_value - summarized_value)::DECIMAL(38, 7), 2)::DOUBLE AS values_difference,
    CASE WHEN abs(values_difference) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM {fao_figures}
WHERE m49_code IS NOT NULL AND fao_category_code IN {agrifood_stages}
WINDOW stage AS (PARTITION BY area_code, year, fao_category_code)
QUALIFY fao_category_level = 1 AND bool_or(fao_category_level = 2) OVER stage
