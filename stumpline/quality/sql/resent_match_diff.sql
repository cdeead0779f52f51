-- The first against the latest document of each re-sent match.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY match_type_number) AS documents,
        row_number() OVER (PARTITION BY match_type_number
            ORDER BY stg_modified_ts, stg_file_name, stg_file_row_number) AS n,
        (event_date, venue, city, first_team, second_team, winner, margin) AS header
    FROM (SELECT DISTINCT * FROM match_details WHERE match_type_number IS NOT NULL)
    QUALIFY documents > 1
), balls AS (
    SELECT DISTINCT match_type_number, n, documents, innings_pos, over_pos, ball_pos,
        (country, batter, bowler, non_striker, runs, extras, player_out) AS ball
    FROM deliveries
    JOIN ranked USING (match_type_number, stg_file_name, stg_file_row_number)
    WHERE extra_pos = 0 AND wicket_pos = 0
), compared AS (
    SELECT match_type_number, CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
        WHEN a.ball IS DISTINCT FROM b.ball THEN 'changed' ELSE 'same' END AS change
    FROM (FROM balls WHERE n = 1) a
    FULL JOIN (FROM balls WHERE n = documents) b
        USING (match_type_number, innings_pos, over_pos, ball_pos)
)
SELECT match_type_number AS match_id, a.documents, a.stg_file_name AS first_file,
    b.stg_file_name AS last_file, a.header IS DISTINCT FROM b.header AS header_changed,
    count(*) FILTER (change = 'added') AS balls_added,
    count(*) FILTER (change = 'removed') AS balls_removed,
    count(*) FILTER (change = 'changed') AS balls_changed,
    count(*) FILTER (change = 'same') AS balls_same
FROM (FROM ranked WHERE n = 1) a
JOIN (FROM ranked WHERE n = documents) b USING (match_type_number)
LEFT JOIN compared USING (match_type_number)
GROUP BY ALL
