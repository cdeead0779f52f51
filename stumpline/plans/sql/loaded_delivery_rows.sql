-- The delivery rows of loadable matches, with each run, extra and wicket on one row only.
SELECT * REPLACE (
        if(extra_pos = 0 AND wicket_pos = 0, runs, 0) AS runs,
        coalesce(if(wicket_pos = 0, extra_runs, NULL), 0) AS extra_runs,
        coalesce(if(wicket_pos = 0, extra_type, NULL), 'None') AS extra_type,
        coalesce(if(extra_pos = 0, player_out, NULL), 'None') AS player_out,
        coalesce(if(extra_pos = 0, player_out_kind, NULL), 'None') AS player_out_kind),
    CASE country WHEN first_team THEN second_team WHEN second_team THEN first_team END
        AS bowler_team
FROM first_rows
WHERE match_id IN (SELECT match_id FROM loadable_matches)
