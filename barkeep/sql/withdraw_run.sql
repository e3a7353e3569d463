-- The latest run is withdrawn.
WITH landed AS (
    SELECT symbol || week_from AS pk, run_id, count(*) AS copies FROM bar_landing GROUP BY ALL HAVING symbol || week_from IS NOT NULL
),
faulty AS (
    SELECT pk, copies AS rows_before FROM landed WHERE run_id = (SELECT max(run_id) FROM bar_landing)
),
other AS (
    SELECT pk, max(run_id) AS restored_run, max_by(copies, run_id) AS rows_after
    FROM landed WHERE run_id < (SELECT max(run_id) FROM bar_landing) GROUP BY pk
),
stored AS (SELECT pk, count(*) AS rows_after FROM bar_history GROUP BY pk)
SELECT pk, rows_before, coalesce(other.rows_after, stored.rows_after, 0) AS rows_after, restored_run
FROM faulty LEFT JOIN other USING (pk) LEFT JOIN stored USING (pk)
