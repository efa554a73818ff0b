SELECT
    area_code, year,
    sum(value) FILTER (item_code = 6508) AS total_value,
    sum(value) FILTER (item_code = 4000001) AS energy_value,
    sum(value) FILTER (item_code = 4000002) AS f_gas_value,
    round((total_value - sum(value) FILTER (item_code <> 6508))::DECIMAL(38, 7), 2)::DOUBLE AS values_difference,
    CASE WHEN abs(values_difference) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM {fao_figures}
WHERE item_code IN (6508, 4000001, 4000002)
GROUP BY area_code, year
