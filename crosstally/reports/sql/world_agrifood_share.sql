SELECT
    year,
    count(*) AS countries,
    sum(country.agrifood_value) AS agrifood_value,
    sum(country.total_value) AS total_value,
    sum(country.agrifood_value) / nullif(sum(country.total_value), 0) AS share
FROM {agrifood_share} AS country
WHERE other_value IS NOT NULL
GROUP BY year
