-- The delivery rows that have every required value.
SELECT *
FROM flat_deliveries
WHERE COLUMNS(['match_type_number', 'country', 'over_no', 'bowler', 'batter', 'non_striker'])
    IS NOT NULL
