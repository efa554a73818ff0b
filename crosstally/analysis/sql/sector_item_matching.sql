WITH sectors AS (
    SELECT iso_code3 AS country_code, year, sector, sum(value) AS cw
    FROM {cw_figures} WHERE value IS NOT NULL GROUP BY ALL
),
items AS (
    SELECT country_code, year, item_code, sum(value) / 1000 AS fao
    FROM {fao_figures} WHERE value IS NOT NULL GROUP BY ALL
),
distances AS (
    SELECT sector, item_code, count(*) AS cells, sum(abs(cw - fao)) / nullif(sum(abs(cw) + abs(fao)), 0) AS distance
    FROM sectors JOIN items USING (country_code, year)
    GROUP BY ALL
)
SELECT
    sector,
    row_number() OVER (PARTITION BY sector ORDER BY round(distance, 9), item_code) AS place,
    item_code, cells, distance
FROM distances
WHERE distance IS NOT NULL
QUALIFY place <= 3
