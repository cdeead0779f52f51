-- Each match of the backfilled match fact.
SELECT match_id, load_run, event_date, venue, team_a, team_b, score_a, score_b, wickets_a, wickets_b
FROM dashboard_match_export
JOIN match_load_runs USING (match_id)
