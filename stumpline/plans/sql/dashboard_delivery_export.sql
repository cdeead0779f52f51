-- One labelled row per delivery row of the loadable matches.
SELECT match_id, innings_pos, over_pos, ball_pos, extra_pos, wicket_pos, event_date, match_type,
    venue,
    if(team_id IS NULL, NULL, country) AS team,
    if(batter_id IS NULL, NULL, batter) AS batter,
    if(non_striker_id IS NULL, NULL, non_striker) AS non_striker,
    if(bowler_id IS NULL, NULL, bowler) AS bowler, bowler_team,
    r.over_no, r.runs, r.extra_runs, r.extra_type, r.player_out, r.player_out_kind
FROM loaded_delivery_rows r
JOIN delivery_fact_build USING (match_id, innings_pos, over_pos, ball_pos, extra_pos, wicket_pos)
