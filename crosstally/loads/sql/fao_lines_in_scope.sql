SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
FROM fao_rows
WHERE domain_code = 'GT' AND source_code = 3050
