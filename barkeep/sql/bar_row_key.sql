SELECT run_id, symbol, week_from, symbol || week_from AS pk FROM bar_landing
