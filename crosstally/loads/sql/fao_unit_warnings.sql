SELECT file_id, unit, count(*) AS lines, min(line_no) AS first_line_no
FROM {fao_lines_in_scope}
WHERE unit IS DISTINCT FROM 'kt'
GROUP BY file_id, unit
