-- The yearly figures of the wanted series, complete or not.
SELECT
    * EXCLUDE (emissions, point),
    (point ->> 'year')::BIGINT AS year,
    (point ->> 'value')::DOUBLE AS value
FROM (
    SELECT *, unnest(emissions) AS point, generate_subscripts(emissions, 1) AS point_no
    FROM {cw_series}
    WHERE data_source = 'Climate Watch' AND gas = 'All GHG'
)
