-- Match ids that are null or repeated.
SELECT match_type_number, if(match_type_number IS NULL, 'null_key', 'duplicate') AS violation,
    count(*) AS row_count, count(DISTINCT (stg_file_name, stg_file_row_number)) AS documents,
    count(DISTINCT stg_file_hashkey) AS contents,
    first(stg_file_name ORDER BY stg_modified_ts, stg_file_name) AS first_file
FROM match_details
GROUP BY match_type_number
HAVING match_type_number IS NULL OR count(*) > 1
