WITH figures AS {fao_figures},
items AS (
    SELECT area_code, country_code, year, ipcc_category_code, item_code, item_name, sum(value) AS value
    FROM figures WHERE ipcc_category_level = 2 GROUP BY ALL
),
totals AS (
    SELECT area_code, year, ipcc_category_code, sum(value) AS category_total
    FROM figures WHERE ipcc_category_level = 1 GROUP BY ALL
)
SELECT *, value / nullif(category_total, 0) AS share
FROM items LEFT JOIN totals USING (area_code, year, ipcc_category_code)
