-- Names under several teams.
SELECT player_name, count(*) AS team_count, string_agg(country, ' | ' ORDER BY country)
    AS team_names,
    (SELECT count(*) FROM deliveries WHERE bowler = player_name) AS bowler_rows,
    (SELECT count(*) FROM deliveries WHERE batter = player_name) AS batter_rows,
    (SELECT count(*) FROM deliveries WHERE non_striker = player_name) AS non_striker_rows
FROM (SELECT DISTINCT player_name, country FROM match_players)
GROUP BY player_name
HAVING count(*) > 1
