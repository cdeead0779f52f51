-- The raw table that a load of all landed files gives.
SELECT file_name AS stg_file_name, record_number AS stg_file_row_number,
    content_key AS stg_file_hashkey, modified_ts AS stg_modified_ts,
    (record -> '$.meta')::VARCHAR AS meta, (record -> '$.info')::VARCHAR AS info,
    (record -> '$.innings')::VARCHAR AS innings
FROM landed_records
WHERE fault IS NULL
