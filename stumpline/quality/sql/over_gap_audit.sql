-- Runs of missing over numbers, found by listing every number that should be there.
WITH missing AS (
    SELECT stg_file_name, stg_file_row_number, innings_pos,
        unnest(range(1, max(over_no))) AS over_no
    FROM deliveries
    GROUP BY stg_file_name, stg_file_row_number, innings_pos
    EXCEPT SELECT stg_file_name, stg_file_row_number, innings_pos, over_no FROM deliveries
), gaps AS (
    SELECT *, over_no - row_number() OVER (
        PARTITION BY stg_file_name, stg_file_row_number, innings_pos ORDER BY over_no) AS gap
    FROM missing
)
SELECT stg_file_name, stg_file_row_number, innings_pos,
    min(over_no)::INT AS first_missing, max(over_no)::INT AS last_missing
FROM gaps
GROUP BY stg_file_name, stg_file_row_number, innings_pos, gap
