-- The stored players and those added to them, as far as they have a team.
WITH teams AS (
    SELECT team_id, team_name FROM stored_teams
    UNION ALL
    SELECT row_number() OVER (ORDER BY country) + greatest(
            0, (SELECT max(team_id) FROM stored_teams), (SELECT max(team_id) FROM stored_players)),
        country
    FROM (SELECT country FROM match_players EXCEPT SELECT team_name FROM stored_teams)
), players AS (
    SELECT player_id, team_id, player_name, player_id AS stored_id FROM stored_players
    UNION ALL
    SELECT (SELECT coalesce(max(player_id), 0) FROM stored_players)
            + row_number() OVER (ORDER BY team_id, player_name),
        team_id, player_name, NULL
    FROM (
        SELECT team_id, player_name FROM match_players JOIN teams ON country = team_name
        EXCEPT SELECT team_id, player_name FROM stored_players
    )
)
SELECT player_id, team_id, team_name, player_name, stored_id FROM players JOIN teams USING (team_id)
