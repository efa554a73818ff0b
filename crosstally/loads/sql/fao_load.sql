WITH fao_rows AS {fao_uploads_as_archive}
SELECT * FROM {fao_bulk_merge}
