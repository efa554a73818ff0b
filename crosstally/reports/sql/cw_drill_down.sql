WITH figures AS (SELECT * RENAME (iso_code3 AS country_code) FROM {cw_figures} WHERE ipcc_category_code IS NOT NULL),
sectors AS (
    SELECT country_code, year, ipcc_category_code, sector, sum(value) AS value
    FROM figures WHERE ipcc_category_level = 2 GROUP BY ALL
),
totals AS (
    SELECT country_code, year, ipcc_category_code, sum(value) AS category_total
    FROM figures WHERE ipcc_category_level = 1 GROUP BY ALL
)
SELECT
    *,
    value / nullif(category_total, 0) AS share,
    dense_rank() OVER (PARTITION BY country_code, year, ipcc_category_code ORDER BY round(value, 6) DESC NULLS LAST)
        AS size_rank
FROM sectors LEFT JOIN totals USING (country_code, year, ipcc_category_code)
