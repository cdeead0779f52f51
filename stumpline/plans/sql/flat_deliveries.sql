-- One row per ball, extra type and wicket of the raw rows, complete or not.
WITH sides AS (
    SELECT stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts,
        info ->> '$.match_type_number' AS match_type_number,
        unnest(innings -> '$[*]') AS side,
        generate_subscripts(innings -> '$[*]', 1) - 1 AS innings_pos
    FROM match_raw
), overs AS (
    SELECT * EXCLUDE (side), side ->> '$.team' AS country, unnest(side -> '$.overs[*]') AS one_over,
        generate_subscripts(side -> '$.overs[*]', 1) - 1 AS over_pos
    FROM sides
), balls AS (
    SELECT * EXCLUDE (one_over), one_over ->> '$.over' AS over_text,
        unnest(one_over -> '$.deliveries[*]') AS ball,
        generate_subscripts(one_over -> '$.deliveries[*]', 1) - 1 AS ball_pos
    FROM overs
), with_extras AS (
    SELECT *, list_sort(json_keys(ball, '$.extras')) AS extra_types,
        unnest(range(greatest(1, len(json_keys(ball, '$.extras'))))) AS extra_pos
    FROM balls
), with_wickets AS (
    SELECT *, unnest(range(greatest(1, len(ball -> '$.wickets[*]')))) AS wicket_pos FROM with_extras
), leaves AS (
    SELECT *, ball ->> '$.bowler' AS bowler, ball ->> '$.batter' AS batter,
        ball ->> '$.non_striker' AS non_striker, ball ->> '$.runs.batter' AS runs,
        ball ->> '$.runs.extras' AS extras, ball ->> '$.runs.total' AS total,
        extra_types[extra_pos + 1] AS extra_type, ball ->> ('/extras/' || extra_type) AS extra_runs,
        (ball -> '$.wickets[*]')[wicket_pos + 1] AS wicket,
        wicket ->> '$.player_out' AS player_out, wicket ->> '$.kind' AS player_out_kind
    FROM with_wickets
)
SELECT COLUMNS('_pos$')::INT, COLUMNS('^stg_'), extra_type,
    try_cast(regexp_extract(
        COLUMNS(['match_type_number', 'runs', 'extras', 'total', 'extra_runs']),
        '^-?\d+$') AS BIGINT),
    nullif(nullif(nullif(
        COLUMNS(['country', 'bowler', 'batter', 'non_striker', 'player_out', 'player_out_kind']),
        ''), 'null'), '\n'),
    try_cast(regexp_extract(over_text, '^-?\d+$') AS INT) + 1 AS over_no,
    CASE WHEN (wicket ->> '$.fielders') NOT IN ('', 'null', '\n')
        THEN (wicket -> '$.fielders')::VARCHAR END AS player_out_fielders
FROM leaves
