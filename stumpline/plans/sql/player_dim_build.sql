-- Players, numbered by team and name.
SELECT row_number() OVER (ORDER BY team_id, player_name) AS player_id,
    team_id, team_name, player_name
FROM (SELECT DISTINCT country AS team_name, player_name FROM match_players)
JOIN team_dim_build USING (team_name)
