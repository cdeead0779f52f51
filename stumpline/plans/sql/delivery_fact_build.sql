-- The delivery fact.
SELECT match_id, innings_pos, over_pos, ball_pos, extra_pos, wicket_pos, t.team_id,
    bowls.player_id AS bowler_id, bats.player_id AS batter_id, waits.player_id AS non_striker_id,
    over_no, runs, extra_runs, extra_type, player_out, player_out_kind
FROM loaded_delivery_rows
LEFT JOIN team_dim_build t ON t.team_name = country
LEFT JOIN player_dim_build bowls ON bowls.team_name = bowler_team AND bowls.player_name = bowler
LEFT JOIN player_dim_build bats ON bats.team_name = country AND bats.player_name = batter
LEFT JOIN player_dim_build waits ON waits.team_name = country AND waits.player_name = non_striker
