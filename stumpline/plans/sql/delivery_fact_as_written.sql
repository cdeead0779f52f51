-- The legacy delivery fact, with players matched by name alone.
WITH listed AS (SELECT DISTINCT player_name, country FROM match_players)
SELECT match_id, country AS team, bowler, bowler_team, batter, batter_team, non_striker,
    non_striker_team, over_no, runs, coalesce(extra_runs, 0) AS extra_runs,
    coalesce(COLUMNS(['extra_type', 'player_out', 'player_out_kind']), 'None')
FROM deliveries
JOIN match_fact_as_written ON match_id = match_type_number
JOIN listed bowls (bowler, bowler_team) USING (bowler)
JOIN listed bats (batter, batter_team) USING (batter)
JOIN listed waits (non_striker, non_striker_team) USING (non_striker)
WHERE country IN (SELECT country FROM listed)
