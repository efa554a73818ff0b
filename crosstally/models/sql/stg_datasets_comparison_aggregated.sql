SELECT country_code, year, sum(COLUMNS('_value'))
FROM {stg_datasets_comparison_granular}
GROUP BY ALL
