SELECT
    *,
    value / nullif(sum(value) OVER (PARTITION BY year, ipcc_category_code), 0) AS share_of_ipcc_category,
    value / nullif(sum(value) OVER (PARTITION BY year, fao_category_code), 0) AS share_of_fao_category
FROM (
    SELECT year, ipcc_category_code, fao_category_code, sum(value) AS value
    FROM {fao_figures}
    WHERE value IS NOT NULL AND m49_code IS NOT NULL AND ipcc_category_level = 2
    GROUP BY ALL
)
