WITH rules (remainder, total, parts) AS (
    VALUES
        (5000001::BIGINT, 6821, [6994, 6504, 6997, 6999, 6510, 6507, 6506, 6505, 6815, 4000001]),
        (5000002, 6817, [4000002]),
        (5000003, 6818, [6991])
),
figures AS (SELECT area_code, year, item_code AS item, if(isnan(value), NULL, value) AS value FROM fao_data)
SELECT
    area_code, year, remainder AS item_code,
    sum(value) FILTER (item = total) AS total_value,
    coalesce(sum(value) FILTER (item IN parts), 0) AS parts_value,
    sum(value) FILTER (item = remainder) AS stored_value,
    round((total_value - parts_value - stored_value)::DECIMAL(38, 7), 2)::DOUBLE AS values_difference,
    CASE WHEN abs(values_difference) <= 0.02 THEN 'OK' ELSE 'NOT OK' END AS status
FROM figures JOIN rules ON item IN (remainder, total) OR item IN parts
GROUP BY area_code, year, remainder
HAVING bool_or(item <> total)
