-- Members that the stored dimensions lack.
SELECT 'team_dim' AS dimension, country AS member, NULL AS qualifier FROM match_players
UNION SELECT 'venue_dim', venue, city FROM match_details WHERE venue IS NOT NULL
UNION SELECT 'player_dim', player_name, country FROM match_players
EXCEPT SELECT 'team_dim', team_name, NULL FROM stored_teams
EXCEPT SELECT 'venue_dim', venue_name, city FROM stored_venues
EXCEPT SELECT 'player_dim', player_name, team_name
FROM stored_players JOIN stored_teams USING (team_id)
