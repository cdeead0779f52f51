-- Each player's appearances and most frequent teammate.
WITH careers AS (
    SELECT team, player_name, count(*) AS matches, count(*) FILTER (winner = team) AS wins,
        min(event_date) AS debut, max(event_date) AS last_match
    FROM first_sheets
    GROUP BY ALL
), mates AS (
    SELECT team, a.player_name, b.player_name AS top_teammate, count(*) AS together
    FROM first_sheets a
    JOIN first_sheets b USING (match_id, team)
    WHERE a.player_name <> b.player_name
    GROUP BY team, a.player_name, b.player_name
    QUALIFY row_number() OVER (PARTITION BY team, a.player_name ORDER BY together DESC,
        top_teammate) = 1
)
SELECT * EXCLUDE (together), coalesce(together, 0) AS matches_together
FROM careers
LEFT JOIN mates USING (team, player_name)
