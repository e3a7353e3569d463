WITH r AS (
  SELECT run_id, count(DISTINCT source_file) AS files, count(*) AS rows, count(DISTINCT symbol) AS symbols,
         count(DISTINCT symbol || week_from) AS keys, min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM bar_landing GROUP BY run_id
)
SELECT r.*,
       (SELECT count(DISTINCT l.source_file) FROM bar_landing l
         WHERE l.run_id = r.run_id AND l.landed_at > r.first_landed + INTERVAL 24 HOUR) AS late_files
FROM r
