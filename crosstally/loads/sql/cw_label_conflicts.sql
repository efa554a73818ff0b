SELECT
    id,
    kept.iso_code3 AS kept_iso_code3,
    kept.sector AS kept_sector,
    sent.iso_code3 AS sent_iso_code3,
    sent.sector AS sent_sector,
    count(DISTINCT year) AS years,
    count(DISTINCT request_id) AS requests,
    max(sent.upload_timestamp_utc) AS last_sent_at
FROM {cw_accepted_rows} AS sent JOIN {cw_load} AS kept USING (id, year)
WHERE kept.iso_code3 <> sent.iso_code3 OR kept.sector <> sent.sector
GROUP BY ALL
