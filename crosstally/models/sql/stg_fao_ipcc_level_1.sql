SELECT iso_alpha3_code, year, ipcc_category_code, value
FROM {fao_figures}
WHERE ipcc_category_level = 1 AND m49_code IS NOT NULL
