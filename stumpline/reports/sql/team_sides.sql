-- Each match between two different teams, once for either of them.
SELECT *, CASE WHEN winner = team THEN 'won' WHEN winner = opponent THEN 'lost'
    WHEN match_result = 'Tie' THEN 'tied' ELSE 'undecided' END AS outcome
FROM (
    SELECT *, unnest([first_team, second_team]) AS team,
        unnest([second_team, first_team]) AS opponent
    FROM first_headers
    WHERE first_team <> second_team
)
