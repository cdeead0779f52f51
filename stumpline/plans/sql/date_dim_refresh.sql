-- The calendar after one run on the files before 2012 and one on all.
WITH runs AS (
    SELECT *, if(full_dt BETWEEN
            (SELECT min(event_date) FROM match_details WHERE stg_modified_ts < '2012-01-01') AND
            (SELECT max(event_date) FROM match_details WHERE stg_modified_ts < '2012-01-01'),
        1, 2) AS load_run
    FROM date_dim_build
)
SELECT full_dt, row_number() OVER (ORDER BY load_run, full_dt) AS date_id, load_run, dayofweek,
    isweekend
FROM runs
