-- How often the toss winner wins.
SELECT match_type, year(event_date)::INT AS year, toss_decision, count(*) AS matches,
    count(*) FILTER (winner = toss_winner) AS toss_winner_wins,
    avg((winner = toss_winner)::INT) AS win_rate
FROM first_headers
WHERE toss_winner IN (first_team, second_team) AND winner IN (first_team, second_team)
GROUP BY ALL
