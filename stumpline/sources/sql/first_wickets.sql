-- One row per dismissal of the first documents.
SELECT *,
    player_out_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
        AS by_bowler
FROM first_rows
WHERE player_out IS NOT NULL AND extra_pos = 0
