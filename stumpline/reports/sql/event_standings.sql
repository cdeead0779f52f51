-- The points table of each event and season. Rates that differ only by float error tie.
WITH results AS (
    SELECT event_name, season, team, count(*) AS played, count(*) FILTER (outcome = 'won') AS won,
        2 * won + count(*) FILTER (outcome <> 'won' AND match_result IN ('Tie', 'No Result'))
            AS points
    FROM team_sides
    WHERE event_name IS NOT NULL AND season IS NOT NULL
    GROUP BY event_name, season, team
), rates AS (
    SELECT s.event_name, s.season, team,
        6 * avg(score) FILTER (country = team) - 6 * avg(score) FILTER (country <> team)
            AS net_run_rate
    FROM team_sides s
    JOIN first_balls USING (match_id)
    WHERE innings_pos IN (0, 1)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY event_name, season
    ORDER BY points DESC, net_run_rate::DECIMAL(30, 12) DESC NULLS LAST)::INT AS place
FROM results
LEFT JOIN rates USING (event_name, season, team)
