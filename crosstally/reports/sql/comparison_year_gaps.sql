WITH gaps AS (
    SELECT
        country_code,
        year + 1 AS first_missing_year,
        lead(year) OVER (PARTITION BY country_code ORDER BY year) - 1 AS last_missing_year
    FROM {datasets_comparison}
),
missing AS (SELECT *, unnest(generate_series(first_missing_year, last_missing_year)) AS year FROM gaps),
cw AS (SELECT DISTINCT iso_code3 AS country_code, year, true AS in_cw FROM {stg_cw_ipcc_level_1}),
fao AS (SELECT DISTINCT iso_alpha3_code AS country_code, year, true AS in_fao FROM {stg_fao_ipcc_level_1})
SELECT
    country_code, first_missing_year, last_missing_year,
    count(*) AS missing_years,
    count(*) - count(in_cw) AS missing_in_cw,
    count(*) - count(in_fao) AS missing_in_fao
FROM missing LEFT JOIN cw USING (country_code, year) LEFT JOIN fao USING (country_code, year)
GROUP BY ALL
