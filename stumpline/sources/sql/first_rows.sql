-- The delivery rows of the first documents, each once, with their header.
SELECT d.*, h.* EXCLUDE (
    match_type_number, stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts)
FROM (SELECT DISTINCT * FROM deliveries) d
JOIN first_headers h USING (match_type_number, stg_file_name, stg_file_row_number)
