SELECT
    country_code,
    sum(values_difference) AS total_difference,
    total_difference / count(values_difference) AS avg_difference,
    sum(round(relative_difference * 10000)) / count(relative_difference) / 10000 AS avg_relative_difference,
    dense_rank() OVER (ORDER BY avg_relative_difference DESC NULLS LAST) AS rank_by_relative_difference
FROM {datasets_comparison}
GROUP BY country_code
