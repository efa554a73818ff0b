SELECT CASE WHEN count(DISTINCT unit) <= 1 THEN 'OK' ELSE 'NOT OK' END AS status FROM cw_data
