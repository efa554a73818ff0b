-- Every record of every upload as a list of fields, beside its header; the header itself is line 0.
WITH texts AS (
    SELECT DISTINCT upload_id, regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10) AS text FROM fao_uploads
),
token_lists AS (
    SELECT upload_id, text, regexp_extract_all(text, '("([^"]|"")*"|[^",\r\n][^,\r\n]*|)(,|\r?\n)') AS tokens FROM texts
),
tokens AS (
    SELECT upload_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM token_lists
    WHERE array_to_string(tokens, '') = text
),
fields AS (
    SELECT
        upload_id,
        token_no,
        regexp_replace(token, '(,|\r?\n)\z', '') AS written,
        if(written LIKE '"%', replace(written[2:-2], '""', '"'), written) AS field,
        count(*) FILTER (ends_with(token, chr(10)))
            OVER (PARTITION BY upload_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS place
    FROM tokens
),
records AS (
    SELECT upload_id, place, list(nullif(field, '') ORDER BY token_no) AS fields
    FROM fields
    GROUP BY ALL
    HAVING count(*) > 1 OR trim(max(written)) <> ''
)
SELECT upload_id, row_number() OVER in_order - 1 AS line_no, fields, first(fields) OVER in_order AS header
FROM records
WINDOW in_order AS (PARTITION BY upload_id ORDER BY place)
