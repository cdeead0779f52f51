-- One row per name on the team sheets of the first documents.
SELECT DISTINCT match_id, country AS team, player_name, event_date, winner
FROM match_players
JOIN first_headers USING (match_type_number, stg_file_name, stg_file_row_number)
