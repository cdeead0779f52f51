-- Match types, numbered by name.
SELECT row_number() OVER (ORDER BY match_type) AS match_type_id, match_type
FROM (SELECT DISTINCT match_type FROM match_details WHERE match_type IS NOT NULL)
