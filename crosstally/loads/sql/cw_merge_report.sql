WITH effects AS (
    SELECT
        request_id,
        version > 1 OR count(stored.id) > 0 AS updates,
        CASE
            WHEN version > 1 THEN abs(revision) > 0.00005
            ELSE bool_or(isnan(stored.value) OR abs(sent.value - stored.value) > 0.00005)
        END AS changes
    FROM {cw_revision_history} AS sent
    LEFT JOIN cw_data AS stored ON stored.id = sent.id AND stored.year = sent.year
    GROUP BY request_id, sent.id, sent.year, version, revision
)
SELECT
    request_id,
    count(*) FILTER (NOT updates) AS inserted,
    count(*) FILTER (updates) AS updated,
    count(*) FILTER (changes) AS changed
FROM effects
GROUP BY request_id
