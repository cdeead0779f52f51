-- Teams with the least name that any chain of matches leads to.
WITH RECURSIVE reached (team, other) AS (
    SELECT team, team FROM (SELECT unnest([first_team, second_team]) AS team FROM first_headers)
    WHERE team IS NOT NULL
    UNION
    SELECT reached.team, opponent FROM reached JOIN team_sides s ON s.team = other
), pools AS (
    SELECT team, min(other) AS pool, count(*) AS pool_teams FROM reached GROUP BY ALL
), sizes AS (
    SELECT pool, count(*) AS pool_matches
    FROM first_headers JOIN pools ON team = coalesce(first_team, second_team)
    GROUP BY ALL
)
SELECT * FROM pools JOIN sizes USING (pool)
