SELECT table_name, column_name, code, count(*) AS row_count
FROM (
    SELECT 'cw_data', 'sector', sector FROM cw_data ANTI JOIN cw_sector_dim USING (sector)
    UNION ALL
    SELECT 'cw_data', 'iso_code3', iso_code3 FROM cw_data ANTI JOIN country_dim ON iso_code3 = iso_alpha3_code
    UNION ALL
    SELECT 'fao_data', 'item_code', item_code::VARCHAR FROM fao_data ANTI JOIN fao_item_dim USING (item_code)
    UNION ALL
    SELECT 'fao_data', 'area_code', area_code::VARCHAR FROM fao_data ANTI JOIN country_dim ON area_code = m49_code
    UNION ALL
    SELECT 'cw_sector_dim', 'ipcc_category_code', ipcc_category_code
    FROM cw_sector_dim ANTI JOIN ipcc_category_dim USING (ipcc_category_code)
    UNION ALL
    SELECT 'fao_item_dim', 'ipcc_category_code', ipcc_category_code
    FROM fao_item_dim ANTI JOIN ipcc_category_dim USING (ipcc_category_code)
    UNION ALL
    SELECT 'fao_item_dim', 'fao_category_code', fao_category_code
    FROM fao_item_dim ANTI JOIN fao_category_dim USING (fao_category_code)
) AS unmatched (table_name, column_name, code)
WHERE code IS NOT NULL
GROUP BY ALL
