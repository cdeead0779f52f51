-- Each innings split at its wickets.
WITH numbered AS (
    SELECT *, sum(score) OVER in_order AS so_far, 1 + count(player_out) OVER (
        in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::INT AS partnership_no
    FROM first_balls
    WINDOW in_order AS (PARTITION BY match_id, innings_pos ORDER BY over_pos, ball_pos)
)
SELECT match_id, innings_pos, partnership_no,
    first(least(batter, non_striker) ORDER BY over_pos, ball_pos) AS player_1,
    first(greatest(batter, non_striker) ORDER BY over_pos, ball_pos) AS player_2,
    count(*) AS balls, sum(score)::BIGINT AS score,
    last(so_far ORDER BY over_pos, ball_pos)::BIGINT AS score_at_end,
    count(player_out) = 0 AS unbroken
FROM numbered
GROUP BY ALL
