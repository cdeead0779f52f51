-- The stored venues and those added to them.
SELECT venue_id, venue_name, city, venue_id AS stored_id FROM stored_venues
UNION ALL
SELECT (SELECT coalesce(max(venue_id), 0) FROM stored_venues)
        + row_number() OVER (ORDER BY venue, city NULLS LAST),
    venue, city, NULL
FROM (
    SELECT venue, city FROM match_details WHERE venue IS NOT NULL
    EXCEPT SELECT venue_name, city FROM stored_venues
)
