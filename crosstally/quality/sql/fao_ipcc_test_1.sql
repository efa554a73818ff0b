SELECT
    country_code, year, ipcc_category_code, value AS total_value,
    sum(value) FILTER (ipcc_category_level = 2) OVER category AS level_2_items_sum,
    round((total_value - level_2_items_sum)::DECIMAL(38, 7), 2)::DOUBLE AS values_difference,
    CASE WHEN abs(values_difference) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM {fao_figures} SEMI JOIN ipcc_category_dim USING (ipcc_category_code)
WHERE ipcc_category_code IN ('A', 'L')
WINDOW category AS (PARTITION BY area_code, year, ipcc_category_code)
QUALIFY ipcc_category_level = 1
