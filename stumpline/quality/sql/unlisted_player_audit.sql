-- Names on the balls that the right team sheet lacks.
WITH seen AS (
    SELECT match_id, country AS batting_team, role, player_name, count(*) AS delivery_rows
    FROM (UNPIVOT (FROM first_rows) ON batter, non_striker, bowler INTO NAME role VALUE player_name)
    GROUP BY ALL
)
SELECT seen.*,
    min(s.player_name) FILTER (lower(trim(s.player_name, ' ')) = lower(trim(seen.player_name, ' ')))
        AS suggested_name
FROM seen
LEFT JOIN first_sheets s
    ON s.match_id = seen.match_id AND if(role = 'bowler', team <> batting_team, team = batting_team)
GROUP BY ALL
HAVING count(*) FILTER (s.player_name = seen.player_name) = 0
