SELECT
    country_code, year,
    sum(value) FILTER (item_code = 6518) AS agrifood_value,
    sum(value) FILTER (item_code = 6825) AS total_value,
    total_value - agrifood_value AS other_value,
    agrifood_value / nullif(total_value, 0) AS share
FROM {fao_figures}
WHERE item_code IN (6518, 6825) AND country_code IS NOT NULL
GROUP BY country_code, year
