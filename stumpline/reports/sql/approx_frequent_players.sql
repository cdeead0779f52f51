-- Names on at least one in 500 delivery rows.
SELECT role, player_name, count(*) AS row_estimate
FROM (UNPIVOT (FROM deliveries) ON batter, bowler INTO NAME role VALUE player_name)
GROUP BY ALL
HAVING 500 * count(*) >= (SELECT count(*) FROM deliveries)
