-- The eight measures of both sides of every first document.
WITH sides AS (
    SELECT match_id, 'a' AS side, first_team AS country FROM first_headers
    UNION ALL SELECT match_id, 'b', second_team FROM first_headers
), played AS (
    SELECT *, extra_pos = 0 AND wicket_pos = 0 AS is_ball
    FROM sides LEFT JOIN first_rows USING (match_id, country)
)
SELECT match_id, side,
    coalesce(max(over_no), 0)::BIGINT AS overs_played,
    count(*) FILTER (is_ball) AS bowls_played,
    count(*) FILTER (is_ball AND extras <> 0) AS extra_bowls_played,
    coalesce(sum(extras) FILTER (is_ball), 0)::BIGINT AS extra_runs_scored,
    count(*) FILTER (is_ball AND runs = 4) AS fours,
    count(*) FILTER (is_ball AND runs = 6) AS sixes,
    coalesce(sum(runs) FILTER (is_ball), 0)::BIGINT + extra_runs_scored AS total_score,
    count(player_out) FILTER (extra_pos = 0) AS wicket_lost
FROM played
GROUP BY match_id, side
