SELECT iso_code3, year, ipcc_category_code, value
FROM {cw_figures}
WHERE ipcc_category_level = 1
