-- The roster rows that have every required value.
SELECT * FROM flat_roster WHERE match_type_number IS NOT NULL AND player_name IS NOT NULL
