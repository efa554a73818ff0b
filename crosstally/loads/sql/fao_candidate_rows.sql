-- What each file would add to the table, repeated keys included, with the figures behind the calculated rows.
WITH lines AS (SELECT * FROM {fao_lines_in_scope} WHERE COLUMNS(['area_code', 'item_code', 'year']) IS NOT NULL),
itemised AS (
    SELECT file_id, area_code, year, item_code, unit, value, flag, note FROM lines WHERE element_code = 723113
    UNION ALL BY NAME
    SELECT file_id, area_code, year, 4000001 AS item_code, 'kt' AS unit, coalesce(sum(value), 0) AS value,
        count(*) AS parts
    FROM lines
    WHERE item_code = 6508 AND element_code IN (7273, 724413, 724313)
    GROUP BY file_id, area_code, year
    UNION ALL BY NAME
    SELECT file_id, area_code, year, 4000002 AS item_code, unit, value, flag, 1 AS parts
    FROM lines
    WHERE item_code = 6508 AND element_code = 717815
),
subtracted AS (
    SELECT file_id, area_code, year, 5000001 AS remainder, 6821 AS item_code, count(*) AS parts,
        coalesce(sum(value), 0) AS value, NULL AS flag
    FROM itemised
    WHERE itemised.item_code IN (6994, 6504, 6997, 6999, 6510, 6507, 6506, 6505, 6815, 4000001)
    GROUP BY file_id, area_code, year
    UNION ALL
    SELECT file_id, area_code, year, remainder, total, 1, value, flag
    FROM itemised JOIN (VALUES (5000002, 6817, 4000002), (5000003, 6818, 6991)) AS rules (remainder, total, item_code)
        USING (item_code)
)
SELECT
    * REPLACE (if(parts IS NULL, note, 'Calculated entry') AS note),
    if(parts IS NULL, NULL, value) AS parts_value
FROM itemised
UNION ALL BY NAME
SELECT
    file_id, area_code, year, remainder AS item_code, 'kt' AS unit, total.value - part.value AS value, part.flag,
    'Calculated entry' AS note, part.parts, part.value AS parts_value, total.value AS total_value
FROM subtracted AS part LEFT JOIN itemised AS total USING (file_id, area_code, year, item_code)
