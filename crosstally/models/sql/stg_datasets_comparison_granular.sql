SELECT country_code, ipcc_category_code, year, cw_value, kilotons / 1000 AS fao_value
FROM {stg_cw_ipcc_level_1} AS cw (country_code, year, ipcc_category_code, cw_value)
NATURAL JOIN {stg_fao_ipcc_level_1} AS fao (country_code, year, ipcc_category_code, kilotons)
