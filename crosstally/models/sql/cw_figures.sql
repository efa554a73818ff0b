-- The stored cw rows with NaN as null, beside their sector's category and level.
SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
FROM cw_data LEFT JOIN cw_sector_dim USING (sector)
