-- The stored teams and those added to them.
SELECT team_id, team_name, team_id AS stored_id FROM stored_teams
UNION ALL
SELECT (SELECT coalesce(max(team_id), 0) FROM stored_teams) + row_number() OVER (ORDER BY country),
    country, NULL
FROM (SELECT country FROM match_players EXCEPT SELECT team_name FROM stored_teams)
