-- Kinds of dismissal per match type and year.
SELECT *, wickets / sum(wickets) OVER (PARTITION BY match_type, year) AS share
FROM (
    SELECT match_type, year(event_date)::INT AS year, coalesce(player_out_kind, 'unknown') AS kind,
        count(*) AS wickets, avg(over_no) AS mean_over
    FROM first_wickets
    GROUP BY ALL
)
