-- The staged rows of the requests that hold no key twice.
SELECT *
FROM {cw_staged_rows}
QUALIFY count(*) OVER (PARTITION BY request_id) = count(DISTINCT (id, year)) OVER (PARTITION BY request_id)
