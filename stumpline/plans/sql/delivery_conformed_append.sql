-- Per match, the delivery rows that fit 255 characters and those that do not.
WITH checked AS (
    SELECT *, greatest(0, length(extra_type), length(player_out), length(player_out_kind)) <= 255
        AS fits
    FROM deliveries
)
SELECT match_type_number AS match_id, count(*) FILTER (fits) AS appended_rows,
    count(*) FILTER (NOT fits) AS rejected_rows,
    coalesce(sum(extra_runs) FILTER (fits), 0)::BIGINT AS extra_runs
FROM checked
GROUP BY ALL
