-- The match fact.
SELECT m.match_id, date_id, match_type_id, venue_id, 50 AS total_overs, 6 AS balls_per_over,
    toss_decision, match_result,
    (SELECT team_id FROM team_dim_build WHERE team_name = first_team) AS team_a_id,
    (SELECT team_id FROM team_dim_build WHERE team_name = second_team) AS team_b_id,
    (SELECT team_id FROM team_dim_build WHERE team_name = toss_winner) AS toss_winner_team_id,
    (SELECT team_id FROM team_dim_build WHERE team_name = winner) AS winner_team_id,
    COLUMNS(a.* EXCLUDE (match_id, side)) AS '\0_by_team_a',
    COLUMNS(b.* EXCLUDE (match_id, side)) AS '\0_by_team_b'
FROM loadable_matches m
JOIN side_measures a ON a.match_id = m.match_id AND a.side = 'a'
JOIN side_measures b ON b.match_id = m.match_id AND b.side = 'b'
JOIN date_dim_build ON full_dt = event_date
JOIN match_type_dim_build USING (match_type)
JOIN venue_dim_build v ON venue_name = venue AND v.city IS NOT DISTINCT FROM m.city
