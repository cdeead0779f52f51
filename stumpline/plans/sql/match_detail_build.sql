-- One typed header per raw row.
WITH leaves AS (
    SELECT stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts,
        ['match_type_number', 'event.name', 'event.match_number', 'event.stage', 'dates[0]',
            'match_type', 'season', 'team_type', 'overs', 'city', 'venue', 'gender', 'teams[0]',
            'teams[1]', 'outcome.winner', 'outcome.result', 'outcome.by.runs', 'outcome.by.wickets',
            'toss.winner', 'toss.decision'] AS paths,
        map(paths, list_transform(paths, lambda path:
            nullif(nullif(nullif(info ->> ('$.' || path), ''), 'null'), '\n'))) AS v
    FROM match_raw
)
SELECT try_cast(regexp_extract(v['match_type_number'], '^-?\d+$') AS BIGINT) AS match_type_number,
    v['event.name'] AS event_name,
    coalesce(v['event.match_number'], v['event.stage'], 'NA') AS match_stage,
    try_cast(regexp_extract(v['dates[0]'], '^\d{4}-\d\d-\d\d$') AS DATE) AS event_date,
    year(event_date)::INT AS event_year, month(event_date)::INT AS event_month,
    day(event_date)::INT AS event_day,
    v['match_type'] AS match_type, v['season'] AS season, v['team_type'] AS team_type,
    try_cast(regexp_extract(v['overs'], '^-?\d+$') AS INT) AS overs,
    v['city'] AS city, v['venue'] AS venue, v['gender'] AS gender,
    v['teams[0]'] AS first_team, v['teams[1]'] AS second_team,
    CASE WHEN v['outcome.winner'] IS NOT NULL THEN 'Result Declared'
        ELSE coalesce(MAP {'tie': 'Tie', 'no result': 'No Result'}[v['outcome.result']],
            v['outcome.result']) END AS match_result,
    coalesce(v['outcome.winner'], 'NA') AS winner,
    coalesce(try_cast(regexp_extract(v['outcome.by.runs'], '^-?\d+$') AS BIGINT) || ' runs',
        try_cast(regexp_extract(v['outcome.by.wickets'], '^-?\d+$') AS BIGINT) || ' wickets',
        'NA') AS margin,
    v['toss.winner'] AS toss_winner,
    array_to_string(list_transform(string_split(v['toss.decision'], ' '),
        lambda word: upper(word[1]) || lower(word[2:])), ' ') AS toss_decision,
    stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts
FROM leaves
