SELECT
    iso_code3 AS country_code, year, ipcc_category_code, value AS total_value,
    sum(value) FILTER (ipcc_category_level = 2) OVER category AS summarized_value,
    round((total_value - summarized_value)::DECIMAL(38, 7), 2)::DOUBLE AS values_difference,
    CASE WHEN abs(values_difference) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM {cw_figures}
WHERE ipcc_category_code IS NOT NULL
WINDOW category AS (PARTITION BY iso_code3, year, ipcc_category_code)
QUALIFY ipcc_category_level = 1 AND bool_or(ipcc_category_level = 2) OVER category
