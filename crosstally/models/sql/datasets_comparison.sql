SELECT
    *,
    cw_value - fao_value AS values_difference,
    round(round(values_difference / nullif(fao_value, 0) * 10000, 10)) / 10000 + 0 AS relative_difference,
    sum(values_difference) OVER years AS running_total_difference,
    avg(values_difference) OVER (years ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS ma5_values_difference,
    cw_value - lag(cw_value) OVER years AS cw_yoy_difference,
    fao_value - lag(fao_value) OVER years AS fao_yoy_difference
FROM {stg_datasets_comparison_aggregated}
WINDOW years AS (PARTITION BY country_code ORDER BY year)
