-- Control totals of the star's seven tables.
SELECT 'venue_dim' AS table_name, count(*) AS row_count, NULL::BIGINT AS runs_total
FROM venue_dim_build
UNION ALL SELECT 'team_dim', count(*), NULL FROM team_dim_build
UNION ALL SELECT 'player_dim', count(*), NULL FROM player_dim_build
UNION ALL SELECT 'match_type_dim', count(*), NULL FROM match_type_dim_build
UNION ALL SELECT 'date_dim', count(*), NULL FROM date_dim_build
UNION ALL
SELECT 'match_fact', count(*), coalesce(sum(total_score_by_team_a + total_score_by_team_b),
    0)::BIGINT
FROM match_fact_build
UNION ALL
SELECT 'delivery_fact', count(*), coalesce(sum(coalesce(runs, 0) + extra_runs), 0)::BIGINT
FROM loaded_delivery_rows
