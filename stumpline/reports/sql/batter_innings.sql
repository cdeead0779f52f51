-- One row per innings in which a batter faced a ball.
SELECT country AS team, batter, match_id, innings_pos, event_date, count(*) AS balls,
    coalesce(sum(runs), 0)::BIGINT AS runs
FROM first_balls
GROUP BY ALL
