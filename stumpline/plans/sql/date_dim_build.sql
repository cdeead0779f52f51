-- Every day from the first match to the last.
WITH days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS full_dt
    FROM match_details
)
SELECT full_dt - min(full_dt) OVER () + 1 AS date_id, full_dt, day(full_dt)::INT AS day,
    month(full_dt)::INT AS month, year(full_dt)::INT AS year, quarter(full_dt)::INT AS quarter,
    isodow(full_dt)::INT AS dayofweek, day(full_dt)::INT AS dayofmonth,
    dayofyear(full_dt)::INT AS dayofyear, strftime(full_dt, '%a') AS dayofweekname,
    isodow(full_dt) >= 6 AS isweekend
FROM days
