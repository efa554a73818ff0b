WITH merged_cw AS {cw_load}, merged_fao AS {fao_load}
SELECT
    country_code,
    earlier.avg_relative_difference AS avg_before,
    later.avg_relative_difference AS avg_after,
    earlier.rank_by_relative_difference AS rank_before,
    later.rank_by_relative_difference AS rank_after,
    rank_before - rank_after AS places_gained
FROM {datasets_comparison_overview} AS earlier
FULL JOIN (WITH cw_data AS (FROM merged_cw), fao_data AS (FROM merged_fao) FROM {datasets_comparison_overview}) AS later
    USING (country_code)
