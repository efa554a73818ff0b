WITH figures AS (
    SELECT *, max(level) OVER (PARTITION BY source, country_code, year, category) AS finest_level
    FROM (
        SELECT 'cw', iso_code3, year, ipcc_category_code, ipcc_category_level, value FROM {cw_figures}
        UNION ALL
        SELECT 'fao', country_code, year, ipcc_category_code, ipcc_category_level, value FROM {fao_figures}
    ) AS both_sources (source, country_code, year, category, level, value)
    WHERE COLUMNS(*) IS NOT NULL AND level IN (1, 2)
)
SELECT
    source, country_code, year,
    sum(value) FILTER (level = 1) AS level_1_value,
    sum(value) FILTER (level = finest_level) AS detailed_value,
    round((level_1_value - detailed_value)::DECIMAL(38, 7), 2)::DOUBLE AS values_difference,
    CASE WHEN abs(values_difference) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM figures
GROUP BY source, country_code, year
HAVING min(level) = 1
