-- The header of each match id's first document.
SELECT match_type_number AS match_id, *
FROM match_details
WHERE match_type_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_type_number ORDER BY stg_modified_ts, stg_file_name, stg_file_row_number) = 1
