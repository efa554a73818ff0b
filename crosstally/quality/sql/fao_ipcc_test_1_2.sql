SELECT * FROM {fao_ipcc_test_1} WHERE ipcc_category_code = 'A'
