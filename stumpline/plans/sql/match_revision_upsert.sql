-- Each match's latest document, after merging the files from 2012 on into the earlier ones.
WITH latest AS (
    SELECT *, CASE WHEN stg_modified_ts < '2012-01-01' THEN 'kept'
        WHEN min(stg_modified_ts) OVER (PARTITION BY match_type_number) < '2012-01-01'
            THEN 'updated'
        ELSE 'inserted' END AS action
    FROM match_details
    WHERE match_type_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_type_number
        ORDER BY stg_modified_ts DESC, stg_file_name DESC, stg_file_row_number DESC) = 1
)
SELECT match_type_number AS match_id, stg_file_name, stg_file_row_number, venue, action,
    count(ball_pos) AS balls, sum(coalesce(runs, 0) + coalesce(extras, 0))::BIGINT AS score
FROM latest
LEFT JOIN (SELECT DISTINCT * FROM deliveries WHERE extra_pos = 0 AND wicket_pos = 0)
    USING (match_type_number, stg_file_name, stg_file_row_number)
GROUP BY ALL
