SELECT
    year,
    count(*) AS countries,
    count(*) FILTER (country.relative_difference > 0) AS countries_positive,
    sum(country.cw_value) AS cw_value,
    sum(country.fao_value) AS fao_value,
    sum(country.cw_value) - sum(country.fao_value) AS values_difference,
    (sum(country.cw_value) - sum(country.fao_value)) / nullif(sum(country.fao_value), 0) AS relative_difference,
    avg(country.relative_difference) AS avg_relative_difference
FROM {datasets_comparison} AS country
GROUP BY year
