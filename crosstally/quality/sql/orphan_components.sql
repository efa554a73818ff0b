SELECT hierarchy, area, year, category_code, count(*) AS parts, sum(value) AS parts_value
FROM (
    SELECT 'cw_ipcc', iso_code3, year, ipcc_category_code, ipcc_category_level, value FROM {cw_figures}
    UNION ALL
    SELECT 'fao_ipcc', area_code::VARCHAR, year, ipcc_category_code, ipcc_category_level, value FROM {fao_figures}
    UNION ALL
    SELECT 'fao_fao', area_code::VARCHAR, year, fao_category_code, fao_category_level, value FROM {fao_figures}
    WHERE fao_category_code IN {agrifood_stages}
) AS figures (hierarchy, area, year, category_code, level, value)
WHERE category_code IS NOT NULL AND level IN (1, 2)
GROUP BY ALL
HAVING min(level) = 2
