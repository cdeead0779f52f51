-- The first headers that the facts accept.
SELECT *
FROM first_headers
WHERE COLUMNS(['event_date', 'match_type', 'venue', 'toss_decision', 'match_result']) IS NOT NULL
    AND first_team IN (SELECT country FROM match_players)
    AND second_team IN (SELECT country FROM match_players)
    AND toss_winner IN (SELECT country FROM match_players)
