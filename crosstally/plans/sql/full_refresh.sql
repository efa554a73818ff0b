WITH merged_cw AS {cw_load}, merged_fao AS {fao_load}
SELECT * FROM (WITH cw_data AS (FROM merged_cw), fao_data AS (FROM merged_fao) FROM {datasets_comparison})
