SELECT *, cw_value - fao_value AS values_difference
FROM (
    SELECT country_code, year, count(*) AS pairs, sum(COLUMNS('_value'))
    FROM {stg_datasets_comparison_granular}
    GROUP BY ALL
)
