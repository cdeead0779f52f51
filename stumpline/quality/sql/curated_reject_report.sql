-- Rows set aside per raw record, table and first missing value.
WITH checked AS (
    SELECT stg_file_name, stg_file_row_number, 'match_players' AS table_name,
        CASE WHEN match_type_number IS NULL THEN 'match_type_number'
            WHEN player_name IS NULL THEN 'player_name' END AS lacking
    FROM flat_roster
    UNION ALL
    SELECT stg_file_name, stg_file_row_number, 'deliveries',
        CASE WHEN match_type_number IS NULL THEN 'match_type_number'
            WHEN country IS NULL THEN 'country' WHEN over_no IS NULL THEN 'over_no'
            WHEN bowler IS NULL THEN 'bowler' WHEN batter IS NULL THEN 'batter'
            WHEN non_striker IS NULL THEN 'non_striker' END
    FROM flat_deliveries
)
SELECT * EXCLUDE (lacking), 'missing_' || lacking AS reason, count(*) AS rejected_rows
FROM checked
WHERE lacking IS NOT NULL
GROUP BY ALL
