SELECT
    country_code, ipcc_category_code, year, relative_difference,
    dense_rank() OVER (ORDER BY relative_difference DESC NULLS LAST) AS rank_by_relative_difference
FROM {datasets_comparison_granular}
