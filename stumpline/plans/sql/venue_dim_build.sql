-- Venues, numbered by name and city.
SELECT row_number() OVER (ORDER BY venue, city NULLS LAST) AS venue_id, venue AS venue_name, city
FROM (SELECT DISTINCT venue, city FROM match_details WHERE venue IS NOT NULL)
