-- The twenty fastest hundreds of each match type.
WITH progress AS (
    SELECT *, row_number() OVER knock AS faced, sum(runs) OVER knock AS made
    FROM first_balls
    WHERE match_type IS NOT NULL
    WINDOW knock AS (PARTITION BY match_id, innings_pos, batter ORDER BY over_pos, ball_pos)
), hundreds AS (
    SELECT match_id, innings_pos, batter, match_type,
        min(faced) FILTER (made >= 100) AS balls_to_hundred,
        sum(runs)::BIGINT AS final_runs
    FROM progress
    GROUP BY ALL
    HAVING max(made) >= 100
)
SELECT *, rank() OVER (PARTITION BY match_type ORDER BY balls_to_hundred)::INT AS place
FROM hundreds
QUALIFY place <= 20
