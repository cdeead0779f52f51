-- Each match's totals in the backfilled delivery fact.
SELECT match_id, load_run, count(*) AS fact_rows, coalesce(sum(runs), 0)::BIGINT AS runs,
    sum(extra_runs)::BIGINT AS extra_runs, count(*) FILTER (player_out <> 'None') AS wickets
FROM loaded_delivery_rows
JOIN match_load_runs USING (match_id)
GROUP BY ALL
