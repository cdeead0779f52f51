-- Matches on every day, with trailing and yearly totals.
WITH days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS full_dt
    FROM first_headers
), daily AS (
    SELECT full_dt, count(match_id) AS matches,
        count(DISTINCT (venue, city)) FILTER (venue IS NOT NULL) AS venues
    FROM days
    LEFT JOIN first_headers ON event_date = full_dt
    GROUP BY ALL
)
SELECT *, sum(matches) OVER (ORDER BY full_dt ROWS 29 PRECEDING)::BIGINT AS matches_30d,
    sum(matches) OVER (PARTITION BY year(full_dt) ORDER BY full_dt)::BIGINT AS matches_ytd
FROM daily
