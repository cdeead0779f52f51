-- What a load makes of each landed file.
WITH files AS (
    SELECT file_name, count(record_number) AS records_seen,
        count(record_number) - count(fault) AS records_loaded,
        if(is_json, arg_min(fault, record_number), 'bad_json') AS first_error,
        min(record_number) FILTER (fault IS NOT NULL) AS first_error_record
    FROM (SELECT file_name, json_valid(file_text) AS is_json FROM landed_files)
    LEFT JOIN landed_records USING (file_name)
    GROUP BY file_name, is_json
)
SELECT *, CASE WHEN first_error IS NULL THEN 'loaded' WHEN records_loaded > 0 THEN 'partly_loaded'
    ELSE 'failed' END AS status
FROM files
