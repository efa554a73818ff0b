SELECT
    printf('Result of %s model%s', check_name, remark) AS test_name,
    count(*) FILTER (status = 'NOT OK') AS not_ok_statuses
FROM (
    SELECT check_name, '' AS remark, status FROM {reconciliation_rows} WHERE check_name <> 'fao_ipcc_test_1'
    UNION ALL SELECT 'cw_source_unit_test', ' (1 = very bad)', status FROM {cw_source_unit_test}
    UNION ALL SELECT 'fao_source_unit_test', ' (1 = very bad)', status FROM {fao_source_unit_test}
)
GROUP BY ALL
