-- Catches, stumpings and run outs per fielder.
WITH named AS (
    SELECT match_id, innings_pos, over_pos, ball_pos, wicket_pos, player_out_kind AS kind,
        unnest(CASE WHEN kind = 'caught and bowled' THEN [to_json(bowler)]
            WHEN json_valid(player_out_fielders) THEN json_extract(player_out_fielders, '$[*].name')
            END) AS entry
    FROM first_wickets
    WHERE kind IN ('caught', 'caught and bowled', 'stumped', 'run out')
), credits AS (
    SELECT DISTINCT * EXCLUDE (entry), entry ->> '$' AS fielder
    FROM named
    WHERE json_type(entry) = 'VARCHAR' AND fielder <> ''
)
SELECT fielder, count(*) FILTER (kind LIKE 'caught%') AS catches,
    count(*) FILTER (kind = 'stumped') AS stumpings, count(*) FILTER (kind = 'run out') AS run_outs,
    count(DISTINCT match_id) AS matches
FROM credits
GROUP BY ALL
