SELECT *, value / nullif(sum(value) OVER (PARTITION BY source, year), 0) AS share
FROM (
    SELECT source, year, ipcc_category_code, count(DISTINCT country_code) AS countries, sum(megatons) AS value
    FROM (
        SELECT 'cw', * FROM {stg_cw_ipcc_level_1} WHERE iso_code3 IN (SELECT iso_alpha3_code FROM country_dim)
        UNION ALL
        SELECT 'fao', * REPLACE (value / 1000 AS value) FROM {stg_fao_ipcc_level_1}
    ) AS totals (source, country_code, year, ipcc_category_code, megatons)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
