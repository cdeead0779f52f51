-- Every name on the raw rows' team sheets, complete or not.
WITH sheets AS (
    SELECT * EXCLUDE (meta, innings), unnest(json_keys(info, '$.players')) AS country,
        unnest(json_extract(info, '$.players.*')) AS sheet
    FROM match_raw
), listed AS (
    SELECT *, unnest(sheet ->> '$[*]') AS entry FROM sheets
)
SELECT try_cast(regexp_extract(info ->> '$.match_type_number', '^-?\d+$') AS BIGINT)
        AS match_type_number,
    country, CASE WHEN entry NOT IN ('', 'null', '\n') THEN entry END AS player_name,
    stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts
FROM listed
