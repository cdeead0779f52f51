-- Every record of the well-formed landed files, with the first error that keeps it from loading.
WITH split AS (
    SELECT file_name, modified_ts, landed_ts, md5(file_text) AS content_key,
        CASE WHEN NOT json_valid(file_text) THEN []
            WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]')
            ELSE [json(file_text)] END AS records
    FROM landed_files
), numbered AS (
    SELECT * EXCLUDE (records), unnest(records) AS record,
        generate_subscripts(records, 1) AS record_number
    FROM split
)
SELECT *,
    CASE WHEN json_type(record) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(record, '$.meta') IS DISTINCT FROM 'OBJECT' THEN 'bad_meta'
        WHEN coalesce(json_type(record, '$.info'), 'NULL') = 'NULL' THEN 'bad_info'
        WHEN json_type(record, '$.innings') IS DISTINCT FROM 'ARRAY' THEN 'bad_innings' END AS fault
FROM numbered
