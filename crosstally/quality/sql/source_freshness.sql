SELECT
    source, country_code,
    max(year) AS last_year,
    max(upload_timestamp_utc) AS last_loaded_at,
    max(max(year)) OVER (PARTITION BY source) - max(year) AS years_behind
FROM (
    SELECT 'cw' AS source, iso_code3 AS country_code, year, value, upload_timestamp_utc FROM {cw_figures}
    UNION ALL
    SELECT 'fao', country_code, year, value, upload_timestamp_utc FROM {fao_figures} WHERE country_code IS NOT NULL
)
WHERE value IS NOT NULL
GROUP BY source, country_code
