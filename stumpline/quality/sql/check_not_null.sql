-- Nulls per required column of the flattened rows.
WITH counts AS (
    UNPIVOT (
        SELECT 'match_players' AS table_name, count(*) AS row_count,
            count(*) - count(COLUMNS(['match_type_number', 'country', 'player_name']))
        FROM flat_roster
        UNION ALL BY NAME
        SELECT 'deliveries' AS table_name, count(*) AS row_count, count(*) - count(
            COLUMNS(['match_type_number', 'country', 'over_no', 'bowler', 'batter', 'non_striker']))
        FROM flat_deliveries
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
)
SELECT *, null_count = 0 AS passed FROM counts
