WITH sent AS {fao_first_load}
SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
FROM fao_data ANTI JOIN sent USING (area_code, item_code, year)
UNION ALL
SELECT sent.* FROM sent LEFT JOIN fao_data USING (area_code, item_code, year)
