WITH entries AS (
    SELECT 'cw_ipcc' AS mapping, sector AS entry, ipcc_category_code AS category, ipcc_category_level AS level,
        (SELECT count(*) FROM cw_data WHERE cw_data.sector = dim.sector) AS fact_rows
    FROM cw_sector_dim AS dim
    UNION ALL
    SELECT 'fao_ipcc', item_code::VARCHAR, ipcc_category_code, ipcc_category_level,
        (SELECT count(*) FROM fao_data WHERE fao_data.item_code = dim.item_code)
    FROM fao_item_dim AS dim
    UNION ALL
    SELECT 'fao_fao', item_code::VARCHAR, fao_category_code, fao_category_level,
        (SELECT count(*) FROM fao_data WHERE fao_data.item_code = dim.item_code)
    FROM fao_item_dim AS dim
),
totals AS (SELECT * FROM entries WHERE level = 1)
SELECT mapping, entry, 'no_category' AS defect, fact_rows FROM entries WHERE level IS NOT NULL AND category IS NULL
UNION ALL
SELECT mapping, entry, 'no_level', fact_rows FROM entries WHERE category IS NOT NULL AND coalesce(level, 0) NOT IN (1, 2)
UNION ALL
SELECT mapping, entry, 'shared_total', fact_rows FROM totals WHERE category IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY mapping, category) > 1
UNION ALL
SELECT mapping, entry, 'no_total', fact_rows FROM entries ANTI JOIN totals USING (mapping, category)
WHERE level = 2 AND category IS NOT NULL
UNION ALL
SELECT mapping, entry, 'one_source', fact_rows FROM totals WHERE mapping <> 'fao_fao' AND category IS NOT NULL
QUALIFY count(DISTINCT mapping) OVER (PARTITION BY category) = 1
UNION ALL
SELECT 'country', m49_code::VARCHAR, if(iso_alpha3_code IS NULL, 'no_code', 'shared_code'),
    (SELECT count(*) FROM fao_data WHERE area_code = m49_code)
FROM country_dim
QUALIFY iso_alpha3_code IS NULL OR count(*) OVER (PARTITION BY iso_alpha3_code) > 1
