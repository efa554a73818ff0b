WITH sent AS {fao_revision_history},
replaced AS (
    SELECT area_code, item_code, year, version + 1 AS version, value AS old, true AS existed FROM sent
    UNION ALL
    SELECT area_code, item_code, year, 1, if(isnan(value), NULL, value), true FROM fao_data
),
effects AS (
    SELECT
        file_id,
        count(existed) > 0 AS updates,
        bool_or(existed AND ((value IS NULL) <> (old IS NULL) OR abs(value - old) > 0.00005)) AS changes
    FROM sent LEFT JOIN replaced USING (area_code, item_code, year, version)
    GROUP BY file_id, area_code, item_code, year
)
SELECT
    file_id,
    count(*) FILTER (NOT updates) AS inserted,
    count(*) FILTER (updates) AS updated,
    count(*) FILTER (changes) AS changed
FROM effects
GROUP BY file_id
