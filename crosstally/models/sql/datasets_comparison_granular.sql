SELECT
    *,
    cw_value - fao_value AS values_difference,
    round(round(values_difference / nullif(fao_value, 0) * 10000, 10)) / 10000 + 0 AS relative_difference,
    sum(values_difference) OVER up_to_this_year AS running_total
FROM {stg_datasets_comparison_granular}
WINDOW up_to_this_year AS (PARTITION BY country_code, ipcc_category_code ORDER BY year RANGE UNBOUNDED PRECEDING)
