SELECT
    file_id, line_no, area_code, item_code, element_code, year, value,
    CASE
        WHEN area_code IS NULL OR item_code IS NULL OR year IS NULL THEN 'missing_key'
        WHEN (element_code = 723113 OR item_code = 6508 AND element_code = 717815)
            AND count(*) OVER (PARTITION BY file_id, area_code, item_code, element_code, year) > 1 THEN 'repeated_key'
    END AS reason
FROM {fao_lines_in_scope}
QUALIFY reason IS NOT NULL
