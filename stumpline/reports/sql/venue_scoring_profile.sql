-- First-innings scores per ground and match type.
SELECT venue, city, match_type, count(*) AS matches, min(made) AS lowest, max(made) AS highest,
    avg(made) AS mean_score, median(made) AS median_score,
    count(*) FILTER (won) AS batting_first_wins
FROM (
    SELECT venue, city, match_type, match_id, sum(score)::BIGINT AS made,
        bool_or(country = winner) AS won
    FROM first_balls
    WHERE innings_pos = 0 AND venue IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
