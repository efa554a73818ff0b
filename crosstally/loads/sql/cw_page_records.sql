SELECT * EXCLUDE (emissions), len(emissions) AS points
FROM {cw_series}
