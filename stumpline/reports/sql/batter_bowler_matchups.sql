-- Every batter against every bowler faced.
SELECT batter, bowler, count(DISTINCT match_id) AS matches, count(*) AS balls,
    coalesce(sum(runs), 0)::BIGINT AS runs, count(*) FILTER (runs = 0) AS dots,
    count(*) FILTER (runs IN (4, 6)) AS boundaries,
    (SELECT count(*) FROM first_wickets w
        WHERE by_bowler AND w.bowler = b.bowler AND w.player_out = b.batter) AS dismissals
FROM first_balls b
GROUP BY batter, bowler
