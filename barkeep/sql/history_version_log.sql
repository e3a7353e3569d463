-- Keys and rows of every landed run, in two batches: all runs but the latest, then that one.
WITH landed AS (
    SELECT run_id, symbol || week_from AS pk, CASE WHEN run_id < (SELECT max(run_id) FROM bar_landing) THEN 1 ELSE 2 END AS version
    FROM bar_landing
),
winners AS (
    SELECT version, pk, count(*) AS copies
    FROM (SELECT *, max(run_id) OVER (PARTITION BY version, pk) AS latest FROM landed WHERE pk IS NOT NULL)
    WHERE run_id = latest
    GROUP BY version, pk
),
first_version AS (
    SELECT pk, count(*) AS copies FROM bar_history
    WHERE pk IS NULL OR pk NOT IN (SELECT pk FROM winners WHERE version = 1)
    GROUP BY pk
),
after_catch_up AS (
    SELECT pk, copies FROM first_version UNION ALL SELECT pk, copies FROM winners WHERE version = 1
),
kept AS (
    SELECT pk, copies FROM after_catch_up
    WHERE pk IS NULL OR pk NOT IN (SELECT pk FROM winners WHERE version = 2)
),
counts AS (
    SELECT 0 AS version, 0 AS rows_kept, (SELECT count(*) FROM bar_history) AS rows_after
    UNION ALL
    SELECT 1, (SELECT coalesce(sum(copies), 0) FROM first_version), (SELECT coalesce(sum(copies), 0) FROM after_catch_up)
    UNION ALL
    SELECT 2, (SELECT coalesce(sum(copies), 0) FROM kept),
        (SELECT coalesce(sum(copies), 0) FROM kept) + (SELECT coalesce(sum(copies), 0) FROM winners WHERE version = 2)
)
SELECT
    version,
    coalesce((SELECT list(DISTINCT run_id ORDER BY run_id) FROM landed WHERE landed.version = counts.version), []) AS runs,
    rows_kept,
    rows_after,
    [] AS batches,
    ['created from bar_history', 'catch-up', 'scheduled load'][version + 1] AS note
FROM counts
