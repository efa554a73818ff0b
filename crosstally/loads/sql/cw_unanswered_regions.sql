WITH asked AS (SELECT DISTINCT request_id, unnest(regions) AS region FROM cw_requests)
SELECT
    request_id, region,
    region IN (SELECT iso_alpha3_code FROM country_dim WHERE iso_alpha3_code IS NOT NULL) AS known,
    (
        SELECT min(iso_alpha3_code) FROM country_dim WHERE upper(trim(iso_alpha3_code)) = upper(trim(region))
    ) AS closest_code
FROM asked
ANTI JOIN (SELECT request_id, iso_code3 AS region FROM {cw_staged_rows}) USING (request_id, region)
WHERE region IS NOT NULL
