SELECT
    iso_code3 AS country_code, year, value AS total_value,
    sum(value) FILTER (ipcc_category_level = 1) OVER country AS summarized_value,
    round(abs(total_value - summarized_value)::DECIMAL(38, 7), 2)::DOUBLE AS absolute_difference,
    CASE WHEN absolute_difference <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM {cw_figures}
WINDOW country AS (PARTITION BY iso_code3, year)
QUALIFY sector = 'Total including LUCF' AND bool_or(ipcc_category_level = 1) OVER country
