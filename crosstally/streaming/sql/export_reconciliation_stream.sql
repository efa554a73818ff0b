WITH checks AS (
    SELECT
        file_id, ipcc_category_code,
        sum(value) FILTER (ipcc_category_level = 1) - sum(value) FILTER (ipcc_category_level = 2) AS gap
    FROM {fao_lines_in_scope} JOIN fao_item_dim USING (item_code)
    WHERE element_code = 723113 AND area_code IS NOT NULL AND year IS NOT NULL AND ipcc_category_code IN ('A', 'L')
    GROUP BY file_id, ipcc_category_code, area_code, year
    HAVING bool_or(ipcc_category_level = 1)
)
SELECT
    file_id, ipcc_category_code,
    count(*) AS checks,
    count(*) FILTER (gap IS NULL OR round(abs(gap)::DECIMAL(38, 7), 2) > 0.02) AS not_ok
FROM checks
GROUP BY ALL
