WITH sent AS {cw_first_load}
SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM cw_data ANTI JOIN sent USING (id, year)
UNION ALL
SELECT sent.* REPLACE (cw_data.iso_code3 AS iso_code3, cw_data.sector AS sector) FROM cw_data JOIN sent USING (id, year)
UNION ALL
SELECT * FROM sent ANTI JOIN cw_data USING (id, year)
