-- Counts of the three curated tables.
WITH ids AS (
    SELECT match_type_number, count(*) AS headers FROM match_detail_build GROUP BY ALL
), kept AS (
    SELECT 'match_details' AS table_name, match_type_number, stg_file_name, stg_file_row_number
    FROM match_detail_build
    UNION ALL
    SELECT 'match_players', match_type_number, stg_file_name, stg_file_row_number
    FROM player_roster_build
    UNION ALL
    SELECT 'deliveries', match_type_number, stg_file_name, stg_file_row_number FROM delivery_build
), flattened AS (
    SELECT 'match_details' AS table_name, count(*) AS all_rows FROM match_raw
    UNION ALL SELECT 'match_players', count(*) FROM flat_roster
    UNION ALL SELECT 'deliveries', count(*) FROM flat_deliveries
)
SELECT table_name, count(stg_file_name) AS row_count,
    count(DISTINCT stg_file_row_number || ':' || stg_file_name) AS documents,
    count(DISTINCT match_type_number) AS matches,
    all_rows - count(stg_file_name) AS set_aside,
    count(stg_file_name) FILTER (headers IS NULL OR table_name = 'match_details' AND headers > 1)
        AS key_violations
FROM flattened
LEFT JOIN kept USING (table_name)
LEFT JOIN ids USING (match_type_number)
GROUP BY table_name, all_rows
