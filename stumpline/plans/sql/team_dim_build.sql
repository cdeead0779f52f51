-- Teams, numbered by name.
SELECT row_number() OVER (ORDER BY country) AS team_id, country AS team_name
FROM (SELECT DISTINCT country FROM match_players)
