SELECT
    page_id, record_no, point_no, id, iso_code3, sector, year, value,
    concat_ws(
        ',',
        if(id IS NULL, 'id', NULL),
        if(iso_code3 IS NULL, 'iso_code3', NULL),
        if(sector IS NULL, 'sector', NULL),
        if(year IS NULL, 'year', NULL),
        if(value IS NULL, 'value', NULL)
    ) AS missing_columns
FROM {cw_points}
WHERE missing_columns <> ''
