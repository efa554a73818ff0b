WITH cw AS (
    SELECT iso_code3 AS country_code, ipcc_category_code, year, count(*) AS n, sum(value) AS total
    FROM {stg_cw_ipcc_level_1}
    GROUP BY ALL
),
fao AS (
    SELECT iso_alpha3_code AS country_code, ipcc_category_code, year, count(*) AS n, sum(value) / 1000 AS total
    FROM {stg_fao_ipcc_level_1}
    GROUP BY ALL
)
SELECT
    country_code, ipcc_category_code, year,
    coalesce(cw.n, 0) AS cw_rows,
    coalesce(fao.n, 0) AS fao_rows,
    cw.total AS cw_value,
    fao.total AS fao_value,
    CASE WHEN fao.n IS NULL THEN 'cw_only' WHEN cw.n IS NULL THEN 'fao_only' ELSE 'both' END AS coverage
FROM cw FULL JOIN fao USING (country_code, ipcc_category_code, year)
WHERE country_code IS NOT NULL AND ipcc_category_code IS NOT NULL
