-- The counts that the coverage estimate approximates.
SELECT item_code, count(*) AS lines, count(DISTINCT area_code) AS areas, count(DISTINCT (area_code, year)) AS area_years
FROM {fao_lines_in_scope}
WHERE element_code = 723113 AND COLUMNS(['area_code', 'item_code', 'year', 'value']) IS NOT NULL
GROUP BY item_code
