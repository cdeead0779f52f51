-- The dashboard's figures per team, match type and year.
SELECT team, match_type, year(event_date)::INT AS year, count(*) AS matches,
    count(*) FILTER (outcome = 'won') AS won, count(*) FILTER (outcome = 'lost') AS lost,
    count(*) FILTER (match_result = 'Tie') AS tied,
    count(*) FILTER (match_result = 'No Result') AS no_results,
    count(*) FILTER (toss_winner = team) AS tosses_won,
    count(*) FILTER (toss_winner = team AND outcome = 'won') AS won_after_toss,
    sum(own.total_score)::BIGINT AS runs_scored, sum(other.total_score)::BIGINT AS runs_conceded,
    sum(own.bowls_played)::BIGINT AS balls_faced, sum(own.wicket_lost)::BIGINT AS wickets_lost,
    sum(other.wicket_lost)::BIGINT AS wickets_taken, sum(own.fours)::BIGINT AS fours,
    sum(own.sixes)::BIGINT AS sixes, sum(own.extra_runs_scored)::BIGINT AS extras_received,
    max(own.total_score) AS highest_score, won / matches AS win_rate,
    6 * runs_scored / nullif(balls_faced, 0) AS run_rate
FROM team_sides s
JOIN side_measures own ON own.match_id = s.match_id AND own.side = if(team = first_team, 'a', 'b')
JOIN side_measures other ON other.match_id = s.match_id AND other.side <> own.side
WHERE s.match_id IN (SELECT match_id FROM loadable_matches)
GROUP BY team, match_type, year
