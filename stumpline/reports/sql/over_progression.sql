-- Each innings over by over.
WITH overs AS (
    SELECT match_id, innings_pos, over_no,
        sum(if(extra_pos = 0 AND wicket_pos = 0, coalesce(runs, 0) + coalesce(extras, 0),
        0))::BIGINT
            AS score,
        count(player_out) FILTER (extra_pos = 0) AS wickets
    FROM first_rows
    GROUP BY ALL
), targets AS (
    SELECT match_id, 1 AS innings_pos, sum(score) + 1 AS target
    FROM overs WHERE overs.innings_pos = 0 GROUP BY match_id
)
SELECT * EXCLUDE (target), sum(score) OVER so_far::BIGINT AS total_runs,
    sum(wickets) OVER so_far::BIGINT AS total_wickets, avg(score) OVER so_far AS run_rate,
    if(target < total_runs, 0, target - total_runs)::BIGINT AS runs_needed
FROM overs
LEFT JOIN targets USING (match_id, innings_pos)
WINDOW so_far AS (PARTITION BY match_id, innings_pos ORDER BY over_no)
