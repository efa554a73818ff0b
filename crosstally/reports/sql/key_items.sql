WITH latest AS (
    SELECT country_code, year, item_code, sum(value) AS value
    FROM {fao_figures}
    WHERE ipcc_category_level = 2 AND country_code IS NOT NULL AND value <> 0
    GROUP BY country_code, year, item_code
    QUALIFY year = max(year) OVER (PARTITION BY country_code)
),
shares AS (
    SELECT
        country_code, year,
        row_number() OVER (PARTITION BY country_code ORDER BY round(abs(value), 6) DESC, item_code) AS place,
        item_code, value,
        abs(value) / nullif(sum(abs(value)) OVER (PARTITION BY country_code), 0) AS share
    FROM latest
)
SELECT *, sum(share) OVER (PARTITION BY country_code ORDER BY place) AS running_share
FROM shares
QUALIFY round(running_share - share, 9) < 0.95
