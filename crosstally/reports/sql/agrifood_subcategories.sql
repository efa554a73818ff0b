SELECT *, value / nullif(sum(value) OVER (PARTITION BY country_code, year), 0) AS share
FROM (
    SELECT country_code, year, fao_category_code, fao_category_name, sum(value) AS value
    FROM {fao_figures} JOIN fao_category_dim USING (fao_category_code)
    WHERE fao_category_level = 1 AND top_level_category_code = 'A' AND country_code IS NOT NULL
    GROUP BY ALL
)
