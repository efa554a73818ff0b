-- The stored fao rows with NaN as null, beside their item's categories and their area's country.
SELECT * REPLACE (if(isnan(value), NULL, value) AS value), iso_alpha3_code AS country_code
FROM fao_data
LEFT JOIN fao_item_dim USING (item_code)
LEFT JOIN country_dim ON m49_code = area_code
