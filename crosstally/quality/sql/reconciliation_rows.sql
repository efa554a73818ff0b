-- The rows of all seven reconciliations, and one blank row for a check that has none.
SELECT *
FROM (
    VALUES ('cw_ipcc_test_1'), ('cw_ipcc_test_2'), ('fao_ipcc_test_1'), ('fao_ipcc_test_1_2'), ('fao_ipcc_test_2'),
        ('fao_fao_test_1'), ('fao_fao_test_2')
) AS checks (check_name)
LEFT JOIN (
    SELECT 'cw_ipcc_test_1', * EXCLUDE (ipcc_category_code) FROM {cw_ipcc_test_1}
    UNION ALL SELECT 'cw_ipcc_test_2', * FROM {cw_ipcc_test_2}
    UNION ALL SELECT 'fao_ipcc_test_1', * EXCLUDE (ipcc_category_code) FROM {fao_ipcc_test_1}
    UNION ALL SELECT 'fao_ipcc_test_1_2', * EXCLUDE (ipcc_category_code) FROM {fao_ipcc_test_1_2}
    UNION ALL SELECT 'fao_ipcc_test_2', * FROM {fao_ipcc_test_2}
    UNION ALL SELECT 'fao_fao_test_1', * EXCLUDE (fao_category_code) FROM {fao_fao_test_1}
    UNION ALL SELECT 'fao_fao_test_2', * FROM {fao_fao_test_2}
) AS results (check_name, country_code, year, total_value, parts_value, difference, status) USING (check_name)
