-- Each venue spelling with the most used one of its group.
SELECT *, count(*) OVER ground AS spellings,
    first(venue) OVER (ground ORDER BY documents DESC, venue) AS canonical_venue
FROM (
    SELECT venue, city, count(*) AS documents
    FROM (SELECT DISTINCT * FROM match_details WHERE venue IS NOT NULL)
    GROUP BY ALL
)
WINDOW ground AS (PARTITION BY lower(trim(split_part(venue, ',', 1), ' ')), city)
