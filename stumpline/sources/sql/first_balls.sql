-- One row per ball of the first documents.
SELECT *, coalesce(runs, 0) + coalesce(extras, 0) AS score
FROM first_rows
WHERE extra_pos = 0 AND wicket_pos = 0
