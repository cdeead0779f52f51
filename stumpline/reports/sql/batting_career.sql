-- Each batter's career for a team.
WITH careers AS (
    SELECT team, batter, count(*) AS innings, sum(balls)::BIGINT AS balls,
        sum(runs)::BIGINT AS runs,
        max(runs) AS highest, count(*) FILTER (runs BETWEEN 50 AND 99) AS fifties,
        count(*) FILTER (runs >= 100) AS hundreds,
        (SELECT count(*) FROM first_wickets WHERE country = i.team AND player_out = i.batter)
            AS dismissals
    FROM batter_innings i
    GROUP BY team, batter
)
SELECT *, runs / nullif(dismissals, 0) AS average, 100 * runs / balls AS strike_rate FROM careers
