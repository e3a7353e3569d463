SELECT run_id, landed_at, source_file, symbol, week_from, open, high, low, close, volume, count(*) AS copies
FROM bar_landing
GROUP BY ALL
HAVING count(*) >= 2
