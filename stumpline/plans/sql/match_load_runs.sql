-- The run that loads each match, if the first sees the files before 2012 and the second all.
WITH early_teams AS (SELECT country FROM match_players WHERE stg_modified_ts < '2012-01-01')
SELECT match_id,
    if(stg_modified_ts < '2012-01-01' AND first_team IN (FROM early_teams)
        AND second_team IN (FROM early_teams) AND toss_winner IN (FROM early_teams), 1,
        2) AS load_run
FROM loadable_matches
