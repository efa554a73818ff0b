WITH known AS (
    SELECT area_code, item_code, year, avg(value) AS value FROM fao_data WHERE NOT isnan(value) GROUP BY ALL
),
steps AS (
    SELECT
        area_code, item_code, year AS previous_year, value AS previous_value,
        lead(year) OVER years AS next_year,
        lead(value) OVER years AS next_value
    FROM known
    WINDOW years AS (PARTITION BY area_code, item_code ORDER BY year)
)
SELECT
    area_code, item_code, year, previous_year, next_year,
    (previous_value * (next_year - year) + next_value * (year - previous_year)) / (next_year - previous_year) AS value
FROM (SELECT *, unnest(range(previous_year + 1, next_year)) AS year FROM steps)
