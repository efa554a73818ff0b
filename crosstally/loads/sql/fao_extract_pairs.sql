SELECT
    file_id, line_no, area_code, item_code, element_code, year, value,
    if(item_code = 6508 AND element_code IN (7273, 724413, 724313, 717815), 'extracted', 'remaining') AS side
FROM {fao_lines_in_scope}
