-- The candidate rows of the files that repeat no key.
WITH candidates AS {fao_candidate_rows}
SELECT *
FROM candidates
WHERE file_id NOT IN (SELECT file_id FROM candidates GROUP BY file_id, area_code, item_code, year HAVING count(*) > 1)
