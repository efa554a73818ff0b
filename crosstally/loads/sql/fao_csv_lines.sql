-- The records of the readable uploads, header included, with their fields as text under the declared names.
WITH named AS (
    SELECT
        upload_id,
        line_no,
        len(fields) = len(header) AS fits,
        fields[list_position(header, 'Domain Code')] AS domain_code,
        fields[list_position(header, 'Domain')] AS domain_name,
        fields[list_position(header, 'Area Code (M49)')] AS area_code,
        fields[list_position(header, 'Area')] AS area_name,
        fields[list_position(header, 'Element Code')] AS element_code,
        fields[list_position(header, 'Element')] AS element_name,
        fields[list_position(header, 'Item Code')] AS item_code,
        fields[list_position(header, 'Item')] AS item_name,
        fields[list_position(header, 'Year Code')] AS year_code,
        fields[list_position(header, 'Year')] AS year,
        fields[list_position(header, 'Source Code')] AS source_code,
        fields[list_position(header, 'Source')] AS source_name,
        fields[list_position(header, 'Unit')] AS unit,
        fields[list_position(header, 'Value')] AS value,
        fields[list_position(header, 'Flag')] AS flag,
        fields[list_position(header, 'Flag Description')] AS flag_description,
        fields[list_position(header, 'Note')] AS note
    FROM {fao_csv_records}
),
sound AS (
    SELECT upload_id, line_no FROM named WHERE line_no = 0 AND COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT upload_id, line_no FROM named
    WHERE line_no > 0 AND fits
        AND regexp_full_match(COLUMNS('^((area|element|item|year|source)_code|year)$'), '[+-]?\d+') IS NOT FALSE
        AND (value IS NULL OR NOT isinf(TRY_CAST(value AS DOUBLE)))
)
SELECT * EXCLUDE (fits)
FROM named
WHERE upload_id NOT IN (SELECT upload_id FROM named ANTI JOIN sound USING (upload_id, line_no))
