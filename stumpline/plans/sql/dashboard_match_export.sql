-- One labelled row per loadable match.
SELECT m.match_id, event_date, year(event_date)::INT AS year, quarter(event_date)::INT AS quarter,
    strftime(event_date, '%a') AS day_name, isodow(event_date) >= 6 AS is_weekend,
    match_type, venue, city, first_team AS team_a, second_team AS team_b,
    toss_winner, toss_decision, match_result,
    if(winner IN (SELECT country FROM match_players), winner, NULL) AS winner,
    a.total_score AS score_a, a.wicket_lost AS wickets_a, a.overs_played AS overs_a,
    a.fours AS fours_a, a.sixes AS sixes_a,
    b.total_score AS score_b, b.wicket_lost AS wickets_b, b.overs_played AS overs_b,
    b.fours AS fours_b, b.sixes AS sixes_b
FROM loadable_matches m
JOIN side_measures a ON a.match_id = m.match_id AND a.side = 'a'
JOIN side_measures b ON b.match_id = m.match_id AND b.side = 'b'
