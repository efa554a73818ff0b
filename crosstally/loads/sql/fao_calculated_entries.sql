SELECT file_id, area_code, item_code, year, total_value, parts, parts_value, value
FROM {fao_accepted_rows}
WHERE parts IS NOT NULL
