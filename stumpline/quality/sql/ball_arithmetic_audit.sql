-- Balls whose counts are missing or do not add up.
WITH itemised AS (
    SELECT *, sum(coalesce(extra_runs, 0)) OVER (PARTITION BY
        stg_file_name, stg_file_row_number, innings_pos, over_pos,
        ball_pos)::BIGINT AS itemised_extras
    FROM (SELECT DISTINCT * FROM deliveries WHERE wicket_pos = 0)
)
SELECT stg_file_name, stg_file_row_number, innings_pos, over_pos, ball_pos,
    match_type_number AS match_id, runs, extras, total, itemised_extras,
    CASE WHEN runs + extras + total IS NULL THEN 'missing_count'
        WHEN runs + extras <> total THEN 'wrong_total'
        WHEN extras <> itemised_extras THEN 'wrong_extras' END AS fault
FROM itemised
WHERE extra_pos = 0 AND fault IS NOT NULL
