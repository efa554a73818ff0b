WITH apart AS (
    SELECT country_code, if(values_difference > 0, 'cw', 'fao') AS higher_source, year, values_difference
    FROM {datasets_comparison}
    WHERE abs(relative_difference) >= 0.05
),
starts AS (
    SELECT *, if(lag(year) OVER years = year - 1, NULL, year) AS start
    FROM apart
    WINDOW years AS (PARTITION BY country_code, higher_source ORDER BY year)
)
SELECT
    country_code, higher_source, first_year,
    max(year) AS last_year,
    count(*) AS years,
    sum(values_difference) AS total_difference
FROM (SELECT *, max(start) OVER (PARTITION BY country_code, higher_source ORDER BY year) AS first_year FROM starts)
GROUP BY ALL
HAVING count(*) >= 3
