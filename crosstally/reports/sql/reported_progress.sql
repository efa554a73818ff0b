WITH changes AS (
    SELECT
        country_code,
        min(year) AS first_year,
        max(year) AS last_year,
        arg_max(cw_value, year) - arg_min(cw_value, year) AS cw_change,
        arg_max(fao_value, year) - arg_min(fao_value, year) AS fao_change
    FROM {stg_datasets_comparison_aggregated}
    WHERE cw_value IS NOT NULL AND fao_value IS NOT NULL
    GROUP BY country_code
    HAVING count(*) > 1
)
SELECT *,
    CASE
        WHEN cw_change < -1e-8 AND fao_change < -1e-8 THEN 'both'
        WHEN cw_change < -1e-8 THEN 'cw_only'
        WHEN fao_change < -1e-8 THEN 'fao_only'
        ELSE 'neither'
    END AS fell_in
FROM changes
