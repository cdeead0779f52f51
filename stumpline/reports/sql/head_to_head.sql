-- The record between every two teams that have met.
SELECT team AS team_1, opponent AS team_2, count(*) AS matches,
    count(*) FILTER (outcome = 'won') AS wins_1, count(*) FILTER (outcome = 'lost') AS wins_2,
    count(*) FILTER (outcome IN ('tied', 'undecided')) AS other_results,
    last(match_id ORDER BY event_date NULLS FIRST, match_id) AS last_match_id,
    max(event_date) AS last_date, last(winner ORDER BY event_date NULLS FIRST, match_id)
        AS last_winner
FROM team_sides
WHERE team < opponent
GROUP BY ALL
