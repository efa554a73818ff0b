SELECT model, layer, if(layer = 'analytics_data_quality', 'view', 'table') AS materialized, row_count
FROM (
    SELECT 'stg_cw_ipcc_level_1', 'analytics_stg', count(*) FROM {stg_cw_ipcc_level_1}
    UNION ALL SELECT 'stg_fao_ipcc_level_1', 'analytics_stg', count(*) FROM {stg_fao_ipcc_level_1}
    UNION ALL
    SELECT 'stg_datasets_comparison_granular', 'analytics_stg', count(*) FROM {stg_datasets_comparison_granular}
    UNION ALL
    SELECT 'stg_datasets_comparison_aggregated', 'analytics_stg', count(*) FROM {stg_datasets_comparison_aggregated}
    UNION ALL SELECT 'datasets_comparison_granular', 'analytics', count(*) FROM {datasets_comparison_granular}
    UNION ALL SELECT 'datasets_comparison', 'analytics', count(*) FROM {datasets_comparison}
    UNION ALL SELECT 'datasets_comparison_overview', 'analytics', count(*) FROM {datasets_comparison_overview}
    UNION ALL SELECT check_name, 'analytics_data_quality', count(status) FROM {reconciliation_rows} GROUP BY check_name
    UNION ALL SELECT 'cw_source_unit_test', 'analytics_data_quality', count(*) FROM {cw_source_unit_test}
    UNION ALL SELECT 'fao_source_unit_test', 'analytics_data_quality', count(*) FROM {fao_source_unit_test}
    UNION ALL SELECT 'data_quality_master', 'analytics_data_quality', count(*) FROM {data_quality_master}
) AS models (model, layer, row_count)
