-- Every bowler's figures per innings.
WITH faults AS (
    SELECT match_id, innings_pos, over_pos, ball_pos, sum(coalesce(extra_runs, 0)) AS given
    FROM first_rows
    WHERE wicket_pos = 0 AND extra_type IN ('wides', 'noballs')
    GROUP BY ALL
), overs AS (
    SELECT match_id, innings_pos, bowler, over_pos, count(*) - count(given) AS legal,
        sum(coalesce(runs, 0) + coalesce(given, 0)) AS conceded
    FROM first_balls
    LEFT JOIN faults USING (match_id, innings_pos, over_pos, ball_pos)
    GROUP BY ALL
)
SELECT match_id, innings_pos, bowler, sum(legal)::BIGINT AS legal_balls,
    count(*) FILTER (legal >= 6 AND conceded = 0) AS maidens,
    sum(conceded)::BIGINT AS runs_conceded,
    (SELECT count(*) FROM first_wickets w WHERE by_bowler AND w.match_id = o.match_id
        AND w.innings_pos = o.innings_pos AND w.bowler = o.bowler) AS wickets,
    6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM overs o
GROUP BY match_id, innings_pos, bowler
