SELECT area_code, count(*) AS lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM fao_rows
WHERE area_code IS NOT NULL
GROUP BY area_code
QUALIFY lines * 100 >= total_lines
