-- Each team sheet against the one before it.
WITH picks AS (
    SELECT *, row_number() OVER (PARTITION BY team, player_name ORDER BY event_date, match_id)
        AS cap
    FROM first_sheets
    WHERE event_date IS NOT NULL
), sheets AS (
    SELECT team, match_id, list(player_name) AS names, count(*) FILTER (cap = 1) AS debuts,
        lag(match_id) OVER in_order AS previous_match_id,
        coalesce(lag(list(player_name)) OVER in_order, []) AS previous
    FROM picks
    GROUP BY team, event_date, match_id
    WINDOW in_order AS (PARTITION BY team ORDER BY event_date, match_id)
)
SELECT team, match_id, previous_match_id, len(list_intersect(names, previous)) AS retained,
    len(names) - retained AS brought_in, len(previous) - retained AS dropped, debuts
FROM sheets
