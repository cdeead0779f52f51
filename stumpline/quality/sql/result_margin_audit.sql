-- Declared and computed margins.
WITH margins AS (
    SELECT match_id, winner, split_part(margin, ' ', 2) AS unit,
        try_cast(split_part(margin, ' ', 1) AS BIGINT) AS declared,
        if(margin LIKE '%runs',
            (SELECT coalesce(sum(if(country = winner, score, -score)), 0) FROM first_balls b
                WHERE b.match_id = h.match_id AND innings_pos IN (0, 1)),
            (SELECT 10 - count(*) FROM first_wickets w
                WHERE w.match_id = h.match_id AND innings_pos IN (0, 1) AND country = winner)
        )::BIGINT AS computed
    FROM first_headers h
    WHERE winner IS NOT NULL AND regexp_full_match(margin, '\d{1,9} (runs|wickets)')
)
SELECT *, declared = computed AS agrees FROM margins
