WITH figures AS (
    SELECT *, if(ipcc_category_level = 1, 1, 0) + if(item_code = 6819, 1, 0) AS times_counted
    FROM {fao_figures}
    WHERE country_code IS NOT NULL
)
SELECT
    country_code, year, value AS total_value,
    sum(value * nullif(times_counted, 0)) OVER country AS summarized_value,
    round((total_value - summarized_value)::DECIMAL(38, 7), 2)::DOUBLE AS values_difference,
    CASE WHEN abs(values_difference) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM figures
WINDOW country AS (PARTITION BY country_code, year)
QUALIFY item_code = 6825 AND max(times_counted) OVER country > 0
