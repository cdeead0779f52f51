-- Results per team and year, per team, and in all.
SELECT CASE grouping(team, year) WHEN 0 THEN 'team_year' WHEN 1 THEN 'team' ELSE 'all' END AS grain,
    team, year, count(*) AS played, count(*) FILTER (outcome = 'won') AS won,
    count(*) FILTER (outcome = 'lost') AS lost, count(*) FILTER (outcome = 'tied') AS tied,
    count(*) FILTER (outcome = 'undecided') AS undecided, won / played AS win_rate
FROM (SELECT *, year(event_date)::INT AS year FROM team_sides)
GROUP BY ROLLUP (team, year)
HAVING count(*) > 0
