-- The legacy match fact, from every pair of header and delivery row. Each pair is seen from
-- both sides, and is blanked to zeros for a side that is not batting.
WITH pairs AS (
    SELECT struct_pack(match_id := match_type_number, event_date, first_team, second_team,
            match_type, venue, city, toss_winner, toss_decision, match_result, winner) AS header,
        unnest(['a', 'b']) AS side, unnest([first_team, second_team]) = country AS bats,
        struct_pack(over_no, runs, extras, extra_runs, outs := (player_out IS NOT NULL)::INT) AS own
    FROM match_details
    JOIN deliveries USING (match_type_number)
    WHERE COLUMNS(['event_date', 'match_type', 'venue', 'city']) IS NOT NULL
        AND first_team IN (SELECT country FROM match_players)
        AND second_team IN (SELECT country FROM match_players)
        AND toss_winner IN (SELECT country FROM match_players)
        AND winner IN (SELECT country FROM match_players)
), sides AS (
    SELECT header, side, max(over_no) AS overs_played, count(*) FILTER (bats) AS bowls_played,
        if(side = 'a', sum(extras), count(*) FILTER (extras <> 0)) AS extra_bowls_played,
        if(side = 'a', count(*) FILTER (extras <> 0), sum(extra_runs)) AS extra_runs_scored,
        count(*) FILTER (runs = 4) AS fours, count(*) FILTER (runs = 6) AS sixes,
        sum(runs) + sum(extra_runs) AS total_score, sum(outs) AS wicket_lost
    FROM (
        SELECT header, side, bats,
            unnest(if(bats, own, {over_no: 0, runs: 0, extras: 0, extra_runs: 0, outs: 0}))
        FROM pairs
    )
    GROUP BY header, side
)
SELECT unnest(a.header),
    COLUMNS(a.* EXCLUDE (header, side))::BIGINT AS '\0_by_team_a',
    COLUMNS(b.* EXCLUDE (header, side))::BIGINT AS '\0_by_team_b'
FROM sides a
JOIN sides b ON a.header IS NOT DISTINCT FROM b.header AND a.side = 'a' AND b.side = 'b'
