SELECT
    row_number() OVER (ORDER BY avg_relative_difference DESC, country_code) AS place,
    country_code, avg_relative_difference, total_difference
FROM {datasets_comparison_overview}
WHERE avg_relative_difference > 0
QUALIFY place <= 5
