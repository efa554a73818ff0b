-- The requests with open bounds set to the UTC year in which they were made.
SELECT * REPLACE (
    coalesce(start_year, year(make_timestamp(epoch_us(received_at)))) AS start_year,
    coalesce(end_year, year(make_timestamp(epoch_us(received_at)))) AS end_year
)
FROM cw_requests
