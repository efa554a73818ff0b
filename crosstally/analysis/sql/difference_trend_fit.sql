SELECT
    country_code,
    count(*) AS years,
    regr_slope(relative_difference, year) AS slope,
    avg(relative_difference) + slope * (2020 - avg(year)) AS level_2020,
    if(count(DISTINCT relative_difference) > 1, corr(relative_difference, year) ** 2, NULL) AS r_squared
FROM {datasets_comparison}
WHERE relative_difference IS NOT NULL
GROUP BY country_code
HAVING count(*) >= 3
