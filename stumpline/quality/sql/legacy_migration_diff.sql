-- Runs and wickets per match in the legacy and the corrected fact.
WITH legacy AS (
    SELECT match_id, count(*) AS n,
        sum(total_score_by_team_a + total_score_by_team_b)::BIGINT AS legacy_runs,
        sum(wicket_lost_by_team_a + wicket_lost_by_team_b)::BIGINT AS legacy_wickets
    FROM match_fact_as_written
    GROUP BY ALL
), corrected AS (
    SELECT match_id, total_score_by_team_a + total_score_by_team_b AS runs,
        wicket_lost_by_team_a + wicket_lost_by_team_b AS wickets
    FROM match_fact_build
)
SELECT * EXCLUDE (n), coalesce(n, 0) AS legacy_rows,
    CASE WHEN n IS NULL THEN 'regained' WHEN runs IS NULL THEN 'withdrawn'
        WHEN n = 1 AND legacy_runs = runs AND legacy_wickets = wickets THEN 'same'
        ELSE 'corrected' END AS verdict
FROM legacy FULL JOIN corrected USING (match_id)
