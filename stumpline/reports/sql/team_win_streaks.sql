-- Runs of three or more wins.
WITH numbered AS (
    SELECT *, lead(match_id) OVER in_order IS NULL AS is_latest,
        row_number() OVER in_order
            - row_number() OVER (PARTITION BY team, outcome ORDER BY event_date, match_id) AS streak
    FROM team_sides
    WHERE event_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY team ORDER BY event_date, match_id)
)
SELECT team, first(match_id ORDER BY event_date, match_id) AS first_match_id,
    last(match_id ORDER BY event_date, match_id) AS last_match_id, min(event_date) AS start_date,
    max(event_date) AS end_date, count(*) AS wins, bool_or(is_latest) AS ongoing
FROM numbered
WHERE outcome = 'won'
GROUP BY team, streak
HAVING count(*) >= 3
