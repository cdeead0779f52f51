-- Each reason for which strict lookups would drop a match.
WITH known AS (SELECT country FROM match_players), judged AS (
    SELECT match_id, coalesce(n, 0) AS delivery_rows, unnest([
        if(event_date IS NULL, 'no_date', NULL), if(match_type IS NULL, 'no_match_type', NULL),
        if(venue IS NULL, 'no_venue', NULL), if(city IS NULL, 'no_city', NULL),
        if(first_team IN (FROM known) AND second_team IN (FROM known), NULL, 'unknown_team'),
        if(toss_winner IN (FROM known), NULL, 'unknown_toss_winner'),
        if(winner IN (FROM known), NULL, 'unknown_winner'),
        if(n IS NULL, 'no_balls', NULL)]) AS reason
    FROM first_headers
    LEFT JOIN (SELECT match_id, count(*) AS n FROM first_rows GROUP BY ALL) USING (match_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
