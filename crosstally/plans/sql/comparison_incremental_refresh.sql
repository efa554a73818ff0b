WITH merged_fao AS {fao_bulk_merge},
touched AS (
    SELECT iso_alpha3_code AS country_code, max(upload_timestamp_utc) AS refreshed_at
    FROM {fao_transform} JOIN fao_item_dim USING (item_code) JOIN country_dim ON m49_code = area_code
    WHERE ipcc_category_level = 1
    GROUP BY ALL
)
SELECT *
FROM (WITH fao_data AS (FROM merged_fao) FROM {datasets_comparison}) LEFT JOIN touched USING (country_code)
