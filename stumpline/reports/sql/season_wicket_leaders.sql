-- The ten leading wicket takers of each season and match type.
SELECT season, match_type, bowler, sum(haul)::BIGINT AS wickets, max(haul) AS best_match,
    rank() OVER (PARTITION BY season, match_type ORDER BY sum(haul) DESC)::INT AS place
FROM (
    SELECT season, match_type, bowler, match_id, count(*) AS haul
    FROM first_wickets
    WHERE by_bowler AND season IS NOT NULL AND match_type IS NOT NULL
    GROUP BY ALL
)
GROUP BY season, match_type, bowler
QUALIFY place <= 10
