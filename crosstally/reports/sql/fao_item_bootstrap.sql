SELECT delivered.*, known.item_code IS NOT NULL AS mapped, known.* EXCLUDE (item_code, item_name)
FROM (
    SELECT item_code, item_name, count(*) AS lines FROM fao_rows WHERE item_code IS NOT NULL GROUP BY ALL
) AS delivered
LEFT JOIN fao_item_dim AS known ON known.item_code = delivered.item_code
