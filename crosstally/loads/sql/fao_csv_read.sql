SELECT * REPLACE (
    TRY_CAST(area_code AS BIGINT) AS area_code,
    TRY_CAST(element_code AS BIGINT) AS element_code,
    TRY_CAST(item_code AS BIGINT) AS item_code,
    TRY_CAST(year_code AS BIGINT) AS year_code,
    TRY_CAST(year AS BIGINT) AS year,
    TRY_CAST(source_code AS BIGINT) AS source_code,
    nullif(TRY_CAST(value AS DOUBLE), 'NaN'::DOUBLE) AS value
)
FROM {fao_csv_lines}
WHERE line_no > 0
