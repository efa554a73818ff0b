SELECT
    country_code, ipcc_category_code,
    count(DISTINCT year) AS years,
    sum(values_difference) AS total_difference,
    sum(abs(values_difference)) AS absolute_difference,
    absolute_difference / nullif(sum(absolute_difference) OVER (PARTITION BY country_code), 0) AS share
FROM {datasets_comparison_granular}
WHERE values_difference IS NOT NULL
GROUP BY country_code, ipcc_category_code
