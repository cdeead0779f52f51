-- Each innings with the batter's record before it.
SELECT team, batter, match_id, innings_pos, runs, row_number() OVER career AS innings_no,
    (sum(runs) OVER career - runs)::BIGINT AS career_runs_before,
    avg(runs) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS form,
    (event_date - lag(event_date) OVER career)::INT AS days_since_last
FROM batter_innings
WHERE event_date IS NOT NULL
WINDOW career AS (PARTITION BY team, batter ORDER BY event_date, match_id, innings_pos)
