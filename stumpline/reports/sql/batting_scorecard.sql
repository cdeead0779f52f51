-- The batting card of every innings.
WITH crease AS (
    SELECT *, unnest([batter, non_striker]) AS player,
        unnest([true, false]) AS faces FROM first_balls
), cards AS (
    SELECT match_id, innings_pos, country AS team, player,
        min((over_pos, ball_pos, NOT faces)) AS entrance, count(*) FILTER (faces) AS balls,
        coalesce(sum(runs) FILTER (faces), 0)::BIGINT AS runs,
        count(*) FILTER (faces AND runs = 4) AS fours, count(*) FILTER (faces AND runs = 6) AS sixes
    FROM crease
    GROUP BY ALL
), outs AS (
    SELECT match_id, innings_pos, country AS team, player_out AS player,
        last(coalesce(player_out_kind, 'unknown') ORDER BY over_pos, ball_pos, wicket_pos) AS kind
    FROM first_wickets
    GROUP BY ALL
)
SELECT * EXCLUDE (entrance, kind), coalesce(kind, 'not out') AS how_out,
    row_number() OVER (PARTITION BY match_id, innings_pos, team ORDER BY entrance)::INT
        AS batting_order
FROM cards
LEFT JOIN outs USING (match_id, innings_pos, team, player)
