WITH fao_rows AS {fao_uploads_as_archive},
figures AS {fao_accepted_rows},
uploads AS (
    SELECT
        upload_id,
        bucket_name,
        file_name,
        row_number() OVER (PARTITION BY bucket_name, file_name ORDER BY uploaded_at, upload_id) AS generation,
        status,
        if(
            status = 'loaded',
            lag(upload_id) OVER (PARTITION BY bucket_name, file_name, status ORDER BY uploaded_at, upload_id),
            NULL
        ) AS corrects
    FROM (SELECT DISTINCT upload_id, bucket_name, uploaded_at FROM fao_uploads)
    JOIN {fao_upload_outcomes} USING (upload_id)
),
sizes AS (SELECT file_id, count(*) AS size FROM figures GROUP BY file_id),
shared AS (
    SELECT
        upload_id,
        count(*) AS size,
        count(*) FILTER ((later.value IS NULL) <> (earlier.value IS NULL) OR abs(later.value - earlier.value) > 0.00005)
            AS changed
    FROM uploads
    JOIN figures AS later ON later.file_id = upload_id
    JOIN figures AS earlier ON earlier.file_id = corrects
        AND earlier.area_code = later.area_code AND earlier.item_code = later.item_code AND earlier.year = later.year
    GROUP BY upload_id
)
SELECT
    uploads.*,
    later.size - coalesce(shared.size, 0) AS added,
    if(corrects IS NULL, NULL, coalesce(shared.changed, 0)) AS changed,
    earlier.size - coalesce(shared.size, 0) AS left_behind
FROM uploads
LEFT JOIN shared USING (upload_id)
LEFT JOIN sizes AS later ON later.file_id = if(corrects IS NULL, NULL, upload_id)
LEFT JOIN sizes AS earlier ON earlier.file_id = corrects
