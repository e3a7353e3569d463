SELECT run_id, date_trunc('hour', landed_at) AS window_start, count(*) AS rows, count(DISTINCT symbol) AS symbols
FROM bar_landing GROUP BY run_id, date_trunc('hour', landed_at)
