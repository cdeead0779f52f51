-- Child keys without a parent.
SELECT 'match_players' AS child_table, match_type_number AS missing_key, count(*) AS orphan_rows
FROM match_players ANTI JOIN match_details USING (match_type_number) GROUP BY ALL
UNION ALL
SELECT 'deliveries', match_type_number, count(*)
FROM deliveries ANTI JOIN match_details USING (match_type_number) GROUP BY ALL
UNION ALL
SELECT 'stored_players', team_id, count(*)
FROM stored_players ANTI JOIN stored_teams USING (team_id) GROUP BY ALL
