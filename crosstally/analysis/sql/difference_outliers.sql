WITH centred AS (
    SELECT
        country_code, ipcc_category_code, year, relative_difference,
        median(relative_difference) OVER history AS median_difference
    FROM {datasets_comparison_granular}
    WHERE relative_difference IS NOT NULL
    WINDOW history AS (PARTITION BY country_code, ipcc_category_code)
    QUALIFY count(*) OVER history >= 5
)
SELECT
    *,
    median(abs(relative_difference - median_difference)) OVER (PARTITION BY country_code, ipcc_category_code) AS mad,
    0.6745 * (relative_difference - median_difference) / nullif(mad, 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
