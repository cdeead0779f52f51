-- Side measures with too many digits.
SELECT *, if(measure IN ('overs_played', 'wicket_lost'), 2, 3) AS max_digits
FROM (UNPIVOT (FROM side_measures) ON COLUMNS(* EXCLUDE (match_id, side))
    INTO NAME measure VALUE measure_value)
WHERE length(abs(measure_value)::VARCHAR) > max_digits
