-- Scoring for every subset of four attributes.
SELECT grouping(team, year, match_type, phase)::INT AS rolled_up, team, year, match_type, phase,
    count(DISTINCT match_id) AS matches, count(*) AS balls, sum(score)::BIGINT AS score,
    count(*) FILTER (runs = 4) AS fours, count(*) FILTER (runs = 6) AS sixes
FROM (
    SELECT *, country AS team, year(event_date)::INT AS year,
        CASE WHEN over_no <= 10 THEN 'opening' WHEN over_no <= 40 THEN 'middle' ELSE 'closing' END
            AS phase
    FROM first_balls
)
GROUP BY CUBE (team, year, match_type, phase)
HAVING count(*) > 0
