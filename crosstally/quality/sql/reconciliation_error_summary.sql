SELECT
    check_name,
    count(status) AS rows_checked,
    count(*) FILTER (status = 'NOT OK') AS not_ok,
    count(status) - count(difference) AS not_comparable,
    max(gap) AS largest_gap,
    sum(gap) / nullif(sum(abs(total_value)) FILTER (gap IS NOT NULL), 0) AS relative_gap
FROM (SELECT *, if(status = 'NOT OK', abs(difference), NULL) AS gap FROM {reconciliation_rows})
GROUP BY check_name
