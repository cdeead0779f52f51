-- Every curated row of one match.
SELECT 'deliveries' AS source_table, stg_file_name, stg_file_row_number, country AS team,
    batter AS player, innings_pos, over_no, ball_pos, runs
FROM deliveries WHERE match_type_number = 3813
UNION ALL
SELECT 'match_players', stg_file_name, stg_file_row_number, country, player_name, NULL, NULL, NULL,
    NULL
FROM match_players WHERE match_type_number = 3813
UNION ALL
SELECT 'match_details', stg_file_name, stg_file_row_number, first_team, NULL, NULL, NULL, NULL, NULL
FROM match_details WHERE match_type_number = 3813
