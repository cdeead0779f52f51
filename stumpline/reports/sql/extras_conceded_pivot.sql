-- Extras given away per team and year.
WITH entries AS (
    SELECT CASE country WHEN first_team THEN second_team WHEN second_team THEN first_team END
        AS team,
        year(event_date)::INT AS year, extra_type, coalesce(extra_runs, 0) AS given
    FROM first_rows
    WHERE extra_type IS NOT NULL AND wicket_pos = 0
)
SELECT team, year, sum(if(extra_type = 'wides', given, 0))::BIGINT AS wides,
    sum(if(extra_type = 'noballs', given, 0))::BIGINT AS noballs,
    sum(if(extra_type = 'byes', given, 0))::BIGINT AS byes,
    sum(if(extra_type = 'legbyes', given, 0))::BIGINT AS legbyes,
    sum(if(extra_type = 'penalty', given, 0))::BIGINT AS penalty, sum(given)::BIGINT AS all_extras,
    all_extras - wides - noballs - byes - legbyes - penalty AS other_extras
FROM entries
WHERE team IS NOT NULL
GROUP BY team, year
