SELECT DISTINCT run_id, landed_at, source_file, symbol, week_from, open, high, low, close, volume FROM bar_landing
